SELECT month(date)::INT AS month, strftime(date, '%b') AS month_name, count(*) AS day_count,
       avg(orders) AS mean_orders
FROM {{daily_orders}}
WHERE day(date) = 24
GROUP BY ALL
