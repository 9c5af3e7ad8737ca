WITH rolled AS (
    SELECT series_name, date, value,
           if(abs(lag(value) OVER days) > 1e-9, value / lag(value) OVER days - 1, NULL)
               AS daily_change,
           if(row_number() OVER days >= 7, stddev_samp(value) OVER (days ROWS 6 PRECEDING), NULL)
               AS volatility_7d,
           if(row_number() OVER days >= 30, avg(value) OVER (days ROWS 29 PRECEDING), NULL)
               AS mean_30d
    FROM {{indicator_daily_fill}}
    WINDOW days AS (PARTITION BY series_name ORDER BY date)
)
SELECT *, if(value > 1.05 * mean_30d + 1e-9, 1, 0) AS is_high,
       if(value < 0.95 * mean_30d - 1e-9, 1, 0) AS is_low
FROM rolled
