SELECT * REPLACE (
    {{finite(geolocation_lat)}} AS geolocation_lat, {{finite(geolocation_lng)}} AS geolocation_lng
)
FROM raw_geolocation
