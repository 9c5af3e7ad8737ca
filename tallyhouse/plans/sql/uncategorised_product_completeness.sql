WITH filled AS (
    SELECT count(*) AS uncategorised, count(product_id) AS product_id,
           count(if(isfinite(COLUMNS(* EXCLUDE (product_id, product_category_name))), 1, NULL))
    FROM raw_products
    WHERE product_category_name IS NULL
)
SELECT column_name, uncategorised,
       (SELECT count(product_category_name) FROM raw_products) AS categorised,
       filled_count, uncategorised - filled_count AS null_count,
       100 * filled_count / nullif(uncategorised, 0) AS completeness_pct
FROM (UNPIVOT filled ON COLUMNS('^product') INTO NAME column_name VALUE filled_count)
