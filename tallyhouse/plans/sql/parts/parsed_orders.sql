WITH parsed AS (
    SELECT order_id, customer_id, order_status,
           {{time(order_purchase_timestamp)}} AS order_purchase_timestamp,
           {{time(order_approved_at)}} AS order_approved_at,
           {{time(order_delivered_carrier_date)}} AS order_delivered_carrier_date,
           {{time(order_delivered_customer_date)}} AS order_delivered_customer_date,
           {{time(order_estimated_delivery_date)}} AS order_estimated_delivery_date
    FROM raw_orders
)
SELECT *,
       CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
            THEN floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
       END::INT AS delivery_days,
       floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INT
           AS delivery_vs_estimate,
       CASE WHEN order_delivered_customer_date < order_estimated_delivery_date + INTERVAL 24 HOUR
            THEN 1 WHEN order_delivered_customer_date IS NOT NULL THEN 0 END AS on_time_delivery,
       order_purchase_timestamp::DATE AS purchase_date
FROM parsed
