WITH votes (zip, state, city, row_count) AS (
    SELECT geolocation_zip_code_prefix, geolocation_state, geolocation_city, count(*)
    FROM (SELECT DISTINCT * FROM raw_geolocation WHERE geolocation_zip_code_prefix NOT NULL)
    GROUP BY ALL
), usual AS (
    SELECT * FROM votes
    WHERE state NOT NULL AND city NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY row_count DESC, state, city) = 1
)
SELECT zip AS zip_code_prefix, lat, lng, coalesce(point_count, 0) AS point_count, state, city
FROM (SELECT DISTINCT zip FROM votes)
LEFT JOIN {{zip_centres}} USING (zip)
LEFT JOIN usual USING (zip)
