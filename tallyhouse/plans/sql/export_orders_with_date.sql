SELECT nullif(COLUMNS(*), ''), {{time(order_purchase_timestamp)}}::DATE AS purchase_date
FROM raw_orders
