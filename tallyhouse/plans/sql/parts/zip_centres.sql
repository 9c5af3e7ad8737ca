SELECT zip, median(lat) AS lat, median(lng) AS lng, count(*) AS point_count
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat,
                    geolocation_lng AS lng
    FROM raw_geolocation
)
WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0)
GROUP BY zip
