SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, count(*) AS row_count,
       list_sort(list_distinct(list(geolocation_city))) AS cities,
       list_sort(list_distinct(list(geolocation_state))) AS states,
       CASE WHEN len(states) = 1 AND len(cities) = 1 THEN 'identical'
            WHEN len(states) = 1 AND count(DISTINCT {{fold(geolocation_city)}}) = 1
                THEN 'city_variations'
            ELSE 'different_locations' END AS duplicate_class
FROM raw_geolocation
WHERE geolocation_zip_code_prefix NOT NULL
  AND isfinite(geolocation_lat) AND isfinite(geolocation_lng)
GROUP BY 1, 2, 3
HAVING row_count > 1
