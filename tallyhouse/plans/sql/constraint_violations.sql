SELECT *, count(*) AS row_count FROM (
    SELECT 'raw_orders', order_id, unnest(reasons) FROM {{checked_orders}}
    UNION ALL
    SELECT 'raw_order_items', order_id || ':' || order_item_id, unnest(reasons)
    FROM {{checked_items}}
    UNION ALL
    SELECT 'raw_reviews', review_id, unnest(reasons) FROM {{checked_reviews}}
    UNION ALL
    SELECT 'raw_payments', order_id || ':' || payment_sequential, 'primary_key'
    FROM raw_payments ANTI JOIN {{load_payments}} USING (order_id, payment_sequential)
) AS violations (table_name, row_key, rule)
GROUP BY ALL
