WITH due AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum({{money(price)}}) + sum({{money(freight_value)}}) AS due
    FROM raw_order_items GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments, sum({{money(payment_value)}}) AS paid
    FROM raw_payments GROUP BY order_id
)
SELECT order_id, coalesce(known, 0) AS is_known_order, coalesce(items, 0) AS item_count,
       coalesce(sellers, 0) AS seller_count, coalesce(payments, 0) AS payment_count,
       coalesce(due, 0)::DECIMAL(18, 2) AS amount_due,
       coalesce(paid, 0)::DECIMAL(18, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(18, 2) AS difference,
       CASE WHEN items IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payments'
            WHEN paid = due THEN 'matched' WHEN paid > due THEN 'overpaid' ELSE 'underpaid'
       END AS outcome
FROM (SELECT order_id, 1 AS known FROM raw_orders)
FULL JOIN due USING (order_id)
FULL JOIN paid USING (order_id)
