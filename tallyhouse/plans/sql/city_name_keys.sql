SELECT geolocation_state, {{fold(geolocation_city)}} AS city_key, sum(uses)::BIGINT AS row_count,
       count(*) AS spelling_count,
       first(geolocation_city ORDER BY uses DESC, geolocation_city) AS usual_spelling
FROM (
    SELECT geolocation_state, geolocation_city, count(*) AS uses FROM raw_geolocation GROUP BY ALL
)
WHERE geolocation_city NOT NULL
GROUP BY ALL
