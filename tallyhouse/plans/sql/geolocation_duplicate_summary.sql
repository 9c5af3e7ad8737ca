SELECT duplicate_class, count(row_count) AS group_count,
       coalesce(sum(row_count - 1), 0)::BIGINT AS surplus_rows,
       100 * surplus_rows / sum(sum(row_count - 1)) OVER () AS surplus_pct,
       (duplicate_class <> 'different_locations')::INT AS safe_to_remove
FROM (SELECT unnest(['identical', 'city_variations', 'different_locations']) AS duplicate_class)
LEFT JOIN {{geolocation_duplicate_groups}} USING (duplicate_class)
GROUP BY duplicate_class
