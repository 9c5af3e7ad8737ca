SELECT * FROM raw_payments QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
