SELECT state_code, region, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       sum({{money(price)}})::DECIMAL(18, 2) AS revenue,
       1e5 * order_count / nullif(population_2017, 0) AS orders_per_100k,
       1e7 * buyer_count / nullif(population_2017 * {{finite(internet_penetration_pct)}}, 0)
           AS buyers_per_100k_online
FROM state_figures
LEFT JOIN (
    FROM raw_orders JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_order_items USING (order_id)
) ON customer_state = state_code
GROUP BY state_code, region, population_2017, internet_penetration_pct
