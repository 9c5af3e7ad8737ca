SELECT series_name, date, series_code, frequency, arg_max(value, position) AS value
FROM {{feed_elements}}
WHERE is_valid
GROUP BY ALL
