WITH times AS (
    SELECT 'raw_orders' AS table_name, column_name, text
    FROM raw_orders UNPIVOT (text FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date
    ))
    UNION ALL
    SELECT 'raw_order_items', 'shipping_limit_date', shipping_limit_date FROM raw_order_items
    UNION ALL
    SELECT 'raw_reviews', column_name, text
    FROM raw_reviews
    UNPIVOT (text FOR column_name IN (review_creation_date, review_answer_timestamp))
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS pattern,
       count(*) AS row_count, min(text) AS example
FROM times
WHERE text IS NOT NULL AND {{time(text)}} IS NULL
GROUP BY ALL
