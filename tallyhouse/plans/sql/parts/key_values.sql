SELECT '$1' AS owner, '$1.' || name AS name, value, count(*) AS n
FROM (
    UNPIVOT (SELECT COLUMNS('(_id|_prefix|_state|_code|category_name)$')::VARCHAR FROM $1)
    ON COLUMNS(*)
)
GROUP BY ALL
