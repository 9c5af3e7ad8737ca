WITH observed AS {{indicator_observations}},
days AS (
    SELECT series_name, frequency, unnest((SELECT list(date) FROM {{period_dates}})) AS date
    FROM (SELECT DISTINCT series_name, frequency FROM observed)
)
SELECT d.series_name, d.date,
       CASE WHEN d.frequency = 'daily' AND a.date < b.date
            THEN a.value + (b.value - a.value) * (d.date - a.date) / (b.date - a.date)
            ELSE coalesce(a.value, b.value) END AS value,
       CASE WHEN a.date = d.date THEN 'observed'
            WHEN a.date IS NULL THEN 'backward'
            WHEN d.frequency = 'daily' AND a.date < b.date THEN 'interpolated'
            ELSE 'forward' END AS fill_kind
FROM days AS d
ASOF LEFT JOIN observed AS a ON d.series_name = a.series_name AND d.date >= a.date
ASOF LEFT JOIN observed AS b ON d.series_name = b.series_name AND d.date <= b.date
