WITH timed AS (
    SELECT order_id, order_status, order_purchase_timestamp
    FROM {{parsed_orders}}
    WHERE purchase_date NOT NULL
)
SELECT * FROM (
    SELECT 'first' AS side,
           row_number() OVER (ORDER BY order_purchase_timestamp, order_id)::INT AS place, *
    FROM timed
    UNION ALL
    SELECT 'last', row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id DESC)::INT, *
    FROM timed
)
WHERE place <= 10
