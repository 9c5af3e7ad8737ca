WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS position,
           unnest(['purchase', 'approval', 'carrier', 'delivery']) AS step,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date]) AS happened
    FROM {{parsed_orders}}
)
SELECT order_id, a.step AS earlier_step, b.step AS later_step,
       epoch(a.happened - b.happened)::BIGINT AS seconds_early
FROM steps AS a JOIN steps AS b USING (order_id)
WHERE a.position < b.position AND a.happened > b.happened
