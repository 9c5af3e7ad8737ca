WITH keyed AS (
    SELECT *, (
        geolocation_zip_code_prefix, {{finite(geolocation_lat)}}, {{finite(geolocation_lng)}}
    ) AS point
    FROM raw_geolocation
)
SELECT * EXCLUDE (point) FROM keyed
QUALIFY count(*) OVER (PARTITION BY point, geolocation_city, geolocation_state) = 1
    AND count(*) OVER (PARTITION BY point) > 1
