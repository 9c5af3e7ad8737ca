WITH estimated AS (
    SELECT *, lag(value) OVER series AS earlier, lead(value) OVER series AS later,
           (date - lag(date) OVER series) / (lead(date) OVER series - lag(date) OVER series) AS way
    FROM {{indicator_observations}}
    WINDOW series AS (PARTITION BY series_name ORDER BY date)
), errors AS (
    SELECT series_name, frequency, count(*) AS tested_count,
           avg(abs(earlier - value)) AS forward_error,
           avg(abs(earlier + (later - earlier) * way - value)) AS interpolated_error,
           avg(abs(later - value)) AS backward_error
    FROM estimated
    WHERE way IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN forward_error <= least(interpolated_error, backward_error) + 1e-9 THEN 'forward'
               WHEN interpolated_error <= backward_error + 1e-9 THEN 'interpolated'
               ELSE 'backward' END AS best_fill
FROM errors
