SELECT *, row_number() OVER (
    PARTITION BY duplicate_class
    ORDER BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
)::INT AS place
FROM {{geolocation_duplicate_groups}}
QUALIFY place <= if(duplicate_class = 'identical', 3, 5)
