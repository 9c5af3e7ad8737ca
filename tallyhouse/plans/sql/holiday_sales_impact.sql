WITH sold AS (
    SELECT category, purchase_date, sum(price) AS takings FROM {{period_sales}} GROUP BY ALL
), days AS (
    SELECT category, unnest((SELECT list(date) FROM {{period_dates}})) AS purchase_date
    FROM (SELECT DISTINCT category FROM sold)
), flags AS (
    FROM {{full_calendar}} UNPIVOT (applies FOR flag IN (
        is_holiday, is_carnival, is_shopping_holiday, is_major_event, christmas_season, is_weekend
    ))
)
SELECT category, flag, count(*) FILTER (applies = 1) AS flagged_days,
       avg(coalesce(takings, 0)) FILTER (applies = 1)::DOUBLE AS flagged_mean,
       avg(coalesce(takings, 0)) FILTER (applies = 0)::DOUBLE AS other_mean,
       flagged_mean / nullif(other_mean, 0) AS lift
FROM days LEFT JOIN sold USING (category, purchase_date) JOIN flags USING (purchase_date)
GROUP BY category, flag
