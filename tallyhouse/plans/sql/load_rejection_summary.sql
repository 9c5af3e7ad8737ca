WITH checked (table_name, reasons) AS (
    SELECT 'fact_orders', reasons FROM {{checked_orders}}
    UNION ALL
    SELECT 'dim_order_items', reasons FROM {{checked_items}}
    UNION ALL
    SELECT 'dim_reviews', reasons FROM {{checked_reviews}}
    UNION ALL
    SELECT 'dim_payments', ['primary_key']
    FROM raw_payments ANTI JOIN {{load_payments}} USING (order_id, payment_sequential)
    UNION ALL
    SELECT 'dim_products', ['product_category_name']
    FROM raw_products ANTI JOIN {{load_products}} USING (product_id)
    UNION ALL
    SELECT 'dim_customers', ['customer_state']
    FROM raw_customers WHERE NOT {{known_state(customer_state)}}
    UNION ALL
    SELECT 'dim_sellers', ['seller_state'] FROM raw_sellers WHERE NOT {{known_state(seller_state)}}
    UNION ALL
    SELECT 'dim_geolocation', ['geolocation_state']
    FROM (SELECT DISTINCT * FROM raw_geolocation) WHERE NOT {{known_state(geolocation_state)}}
)
SELECT table_name, rule, count(*) AS rejected_rows,
       count(*) FILTER (len(reasons) = 1) AS sole_cause_rows
FROM (SELECT *, unnest(reasons) AS rule FROM checked)
GROUP BY ALL
