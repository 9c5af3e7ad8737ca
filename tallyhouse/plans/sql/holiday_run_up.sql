WITH daily AS (
    SELECT date, coalesce(orders, 0) AS orders
    FROM {{period_dates}} LEFT JOIN {{daily_orders}} USING (date)
), usual AS (
    SELECT c.date, median(orders) AS usual
    FROM {{comparable_dates}} AS c JOIN daily ON daily.date = c.other
    GROUP BY ALL
)
SELECT holiday_name, (date - holiday_date)::INT AS days_after, count(*) AS day_count,
       avg(orders) AS mean_orders, avg(usual) AS usual_orders,
       100 * avg(orders) / nullif(avg(usual), 0) - 100 AS lift_pct
FROM daily JOIN usual USING (date) JOIN public_holidays ON abs(date - holiday_date) <= 7
GROUP BY ALL
