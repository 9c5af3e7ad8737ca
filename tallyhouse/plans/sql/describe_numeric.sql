WITH cells AS (
    SELECT 'raw_order_items' AS table_name, column_name, cell
    FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (price, freight_value))
    UNION ALL
    SELECT 'raw_payments', 'payment_value', payment_value FROM raw_payments
    UNION ALL
    SELECT 'raw_products', column_name, cell
    FROM raw_products UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (product_id, product_category_name)))
    )
    UNION ALL
    SELECT 'raw_geolocation', column_name, cell
    FROM raw_geolocation UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (geolocation_lat, geolocation_lng)
    )
), measures AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE data_type = 'DOUBLE' AND starts_with(table_name, 'raw_')
)
SELECT table_name, column_name, count(x) AS value_count, count(is_cell) - count(x) AS null_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM measures
LEFT JOIN (SELECT *, true AS is_cell, {{finite(cell)}} AS x FROM cells)
    USING (table_name, column_name)
GROUP BY ALL
