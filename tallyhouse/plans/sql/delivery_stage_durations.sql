WITH stages AS (
    SELECT month_start, unnest(['approval', 'handling', 'transit']) AS stage, epoch(unnest([
        order_approved_at - order_purchase_timestamp,
        order_delivered_carrier_date - order_approved_at,
        order_delivered_customer_date - order_delivered_carrier_date
    ])) / 3600 AS hours
    FROM {{period_orders}}
)
SELECT month_start, stage, count(*) AS order_count, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM stages
WHERE hours >= 0
GROUP BY ALL
