SELECT count(*) AS total_rows,
       count(DISTINCT point) AS distinct_rows,
       count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng))
           AS distinct_keys,
       total_rows - distinct_rows AS exact_duplicates,
       total_rows - distinct_keys AS key_duplicates,
       key_duplicates - exact_duplicates AS conflicts,
       100 * exact_duplicates / nullif(total_rows, 0) AS exact_pct,
       100 * key_duplicates / nullif(total_rows, 0) AS key_pct,
       CASE WHEN exact_duplicates > 10 * conflicts THEN 'drop_duplicates'
            WHEN conflicts < 1000 THEN 'clean_conflicts' ELSE 'change_key' END AS advice
FROM {{address_rows}} AS point
