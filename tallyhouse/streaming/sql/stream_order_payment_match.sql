SELECT order_id,
       CASE WHEN placed.order_id IS NULL THEN 'orphan_payment'
            WHEN payment.order_id IS NULL THEN 'unpaid' ELSE 'matched' END AS match_status,
       purchase_date, count(payment.order_id) AS payment_count,
       sum({{money(payment_value)}})::DECIMAL(18, 2) AS amount_paid
FROM {{parsed_orders}} AS placed
FULL JOIN (SELECT DISTINCT * FROM raw_payments) AS payment USING (order_id)
GROUP BY ALL
