WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng,
           count(*) AS row_count
    FROM raw_geolocation
    WHERE isfinite(geolocation_lat) AND isfinite(geolocation_lng)
    GROUP BY ALL
), readings AS (
    -- The point as given, with either or both signs changed, and with its coordinates swapped.
    SELECT p.*, list_transform(
        [[p.lat, p.lng], [-p.lat, p.lng], [p.lat, -p.lng], [-p.lat, -p.lng], [p.lng, p.lat]],
        lambda x: sin(radians(x[1])) * sin(radians(c.lat))
                  + cos(radians(x[1])) * cos(radians(c.lat)) * cos(radians(x[2] - c.lng))
                  >= cos(100 / 6371)
    ) AS is_near
    FROM points AS p LEFT JOIN {{zip_centres}} AS c USING (zip)
)
SELECT zip AS zip_code_prefix, lat, lng,
       CASE WHEN lat = 0 AND lng = 0 THEN 'placeholder'
            WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'off_globe'
            WHEN is_near[1] IS NOT false THEN NULL
            WHEN is_near[2] OR is_near[3] OR is_near[4] THEN 'wrong_sign'
            WHEN is_near[5] THEN 'swapped'
            ELSE 'far' END AS fault,
       row_count
FROM readings
WHERE fault IS NOT NULL
