WITH missing (name) AS (
    SELECT product_category_name FROM raw_products WHERE product_category_name NOT NULL
    EXCEPT
    SELECT product_category_name FROM category_names
)
SELECT count(DISTINCT product_category_name) AS product_categories,
       (SELECT count(*) FROM category_names) AS lookup_categories,
       (SELECT count(*) FROM missing) AS missing_count,
       (SELECT coalesce(list(name ORDER BY name), []) FROM missing) AS missing_categories,
       count(*) - count(product_category_name) AS null_category_products
FROM raw_products
