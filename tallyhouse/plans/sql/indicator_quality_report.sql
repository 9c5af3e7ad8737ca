WITH elements AS {{feed_elements}},
dropped AS (
    SELECT series_name, count(element) FILTER (NOT is_valid) AS dropped FROM elements GROUP BY ALL
), valid AS (
    SELECT *, date - lag(date) OVER (PARTITION BY series_name ORDER BY date) AS step
    FROM elements
    WHERE is_valid
)
SELECT series_name,
       CASE WHEN dropped IS NULL THEN 'failed' WHEN count(date) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       count(date) AS valid_count, coalesce(dropped, 0) AS dropped_count,
       count(date) - count(DISTINCT date) AS repeated_dates,
       count(*) FILTER (step > 1) AS date_gaps,
       min(date) AS first_date, max(date) AS last_date,
       min(value) AS min_value, max(value) AS max_value
FROM indicator_feeds
LEFT JOIN dropped USING (series_name)
LEFT JOIN valid USING (series_name)
GROUP BY series_name, dropped
