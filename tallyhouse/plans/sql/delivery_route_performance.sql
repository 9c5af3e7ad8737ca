WITH shipments AS (
    SELECT order_id, seller_state, sum({{money(price)}}) AS price,
           sum({{money(freight_value)}}) AS freight
    FROM raw_order_items JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT seller_state, customer_state, count(*) AS order_count,
       avg(delivery_days) AS avg_delivery_days, avg(100 * on_time_delivery) AS on_time_pct,
       100 * sum(freight)::DOUBLE / nullif(sum(price), 0) AS freight_pct
FROM shipments JOIN {{parsed_orders}} USING (order_id) JOIN raw_customers USING (customer_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
