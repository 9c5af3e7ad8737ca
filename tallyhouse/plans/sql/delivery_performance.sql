-- Whole-number division takes the means to one decimal exactly, with halves going up.
SELECT scope, count(order_id) AS total_orders, count(delivery_days) AS orders_with_delivery_days,
       count(*) FILTER (on_time_delivery = 1) AS on_time_orders,
       count(*) FILTER (on_time_delivery = 0) AS late_orders,
       (20 * sum(delivery_days) // count(delivery_days) + 1) // 2 / 10 AS avg_delivery_days,
       (2000 * sum(on_time_delivery) // count(on_time_delivery) + 1) // 2 / 10 AS on_time_pct
FROM (VALUES ('all'), ('delivered')) AS scopes (scope)
LEFT JOIN {{parsed_orders}} ON scope = 'all' OR order_status = 'delivered'
GROUP BY scope
