WITH products AS (
    SELECT count(*) AS total,
           count(*) FILTER (coalesce(product_category_name, 'unknown') = 'unknown') AS unknowns
    FROM raw_products
)
SELECT total_orders, (SELECT count(*) FROM raw_customers) AS total_customers,
       (SELECT total FROM products) AS total_products,
       (SELECT count(*) FROM raw_sellers) AS total_sellers, avg_delivery_days, on_time_pct,
       (SELECT unknowns FROM products) AS unknown_products,
       (SELECT (20000 * unknowns // nullif(total, 0) + 1) // 2 / 100 FROM products) AS unknown_pct
FROM {{delivery_performance}}
WHERE scope = 'all'
