SELECT order_id, if(reasons = [], 'loaded', 'quarantined') AS destination, reasons,
       order_purchase_timestamp, delivery_days, delivery_vs_estimate, on_time_delivery
FROM {{checked_orders}}
