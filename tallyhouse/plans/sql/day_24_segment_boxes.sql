WITH days AS (
    SELECT (day(date) = 24)::INT AS is_day_24, (month(date) = 12)::INT AS is_december, orders
    FROM {{daily_orders}}
), boxed AS (
    SELECT *, quantile_cont(orders, 0.25) OVER cell AS low,
           quantile_cont(orders, 0.75) OVER cell AS high
    FROM days
    WINDOW cell AS (PARTITION BY is_day_24, is_december)
)
SELECT is_day_24, is_december, count(orders) AS day_count, avg(orders) AS mean_orders,
       min(low) AS q1, median(orders) AS median_orders, min(high) AS q3,
       min(least(orders, low)) FILTER (orders >= low - 1.5 * (high - low)) AS whisker_low,
       max(greatest(orders, high)) FILTER (orders <= high + 1.5 * (high - low)) AS whisker_high,
       count(*) FILTER (greatest(low - orders, orders - high) > 1.5 * (high - low)) AS outlier_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (is_day_24, is_december)
LEFT JOIN boxed USING (is_day_24, is_december)
GROUP BY ALL
