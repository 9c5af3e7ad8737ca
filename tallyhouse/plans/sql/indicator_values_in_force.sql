WITH timed AS (
    SELECT *, max(date) OVER (PARTITION BY series_name ORDER BY position) AS known_on
    FROM {{feed_elements}}
), observed AS (
    SELECT DISTINCT series_name, known_on,
           max(date) OVER known AS date, arg_max(value, (date, position)) OVER known AS value
    FROM timed
    WHERE timed.date IS NOT NULL AND isfinite(timed.value)
    WINDOW known AS (PARTITION BY series_name ORDER BY known_on)
), days AS (
    SELECT series_name, unnest((SELECT list(date) FROM {{period_dates}})) AS date
    FROM indicator_feeds
)
SELECT d.series_name, d.date, o.value, (d.date - o.date)::INT AS age_days
FROM days AS d
ASOF JOIN observed AS o ON d.series_name = o.series_name AND d.date >= o.known_on
