WITH exported (table_name, rows_read, kept, rows_loaded) AS (
    SELECT 'fact_orders', count(*), count(*), (SELECT count(*) FROM {{load_orders}})
    FROM raw_orders
    UNION ALL
    SELECT 'dim_order_items', count(*), count(*), (SELECT count(*) FROM {{load_order_items}})
    FROM raw_order_items
    UNION ALL
    SELECT 'dim_payments', count(*), count(*), (SELECT count(*) FROM {{load_payments}})
    FROM raw_payments
    UNION ALL
    SELECT 'dim_reviews', count(*), count(DISTINCT review_id),
           (SELECT count(*) FROM {{load_reviews}})
    FROM raw_reviews
    UNION ALL
    SELECT 'dim_products', count(*), count(*), (SELECT count(*) FROM {{load_products}})
    FROM raw_products
    UNION ALL
    SELECT 'dim_geolocation', count(*), count(DISTINCT point),
           (SELECT count(*) FROM {{load_geolocation}})
    FROM {{address_rows}} AS point
    UNION ALL
    SELECT 'dim_customers', count(*), count(*), count(*) FILTER ({{known_state(customer_state)}})
    FROM raw_customers
    UNION ALL
    SELECT 'dim_sellers', count(*), count(*), count(*) FILTER ({{known_state(seller_state)}})
    FROM raw_sellers
), derived (table_name, row_count) AS (
    VALUES ('dim_states', (SELECT count(*) FROM state_figures)),
           ('dim_holidays', (SELECT count(*) FROM {{period_dates}})),
           ('dim_economic_indicators', (SELECT count(*) FROM {{period_dates}})),
           ('dim_product_categories', (SELECT count(*) FROM {{extended_categories}}))
)
SELECT table_name, rows_read, rows_read - kept AS rows_removed, kept - rows_loaded AS rows_rejected,
       rows_loaded
FROM exported
UNION ALL
SELECT table_name, row_count, 0, 0, row_count FROM derived
