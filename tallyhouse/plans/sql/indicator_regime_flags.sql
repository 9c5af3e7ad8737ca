SELECT series_name, date, value,
       if(value = lag(value) OVER (PARTITION BY series_name ORDER BY date), 0, 1) AS is_changed,
       median(value) OVER (PARTITION BY series_name) AS series_median,
       (value > series_median + 1e-9)::INT AS is_above_median
FROM {{indicator_daily_fill}}
