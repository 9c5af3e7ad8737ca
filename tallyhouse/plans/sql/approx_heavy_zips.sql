SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS approx_rows,
       sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_geolocation
WHERE zip_code_prefix NOT NULL
GROUP BY zip_code_prefix
QUALIFY approx_rows >= 0.002 * total_rows
