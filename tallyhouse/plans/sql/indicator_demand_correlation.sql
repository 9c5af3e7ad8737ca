WITH demand AS (
    SELECT date, coalesce(orders, 0) AS orders
    FROM {{period_dates}} LEFT JOIN {{daily_orders}} USING (date)
), lagged AS (
    SELECT *, unnest([0, 7, 30]) AS lag_days FROM {{indicator_daily_fill}}
)
SELECT series_name, lag_days, count(*) AS day_count,
       if(min(value) < max(value) AND min(orders) < max(orders), corr(value, orders), NULL)
           AS correlation
FROM lagged JOIN demand ON demand.date = lagged.date + lag_days
GROUP BY series_name, lag_days
