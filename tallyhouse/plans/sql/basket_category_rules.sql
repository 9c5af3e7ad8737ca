WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS support,
           count(DISTINCT order_id) OVER () AS total
    FROM (
        SELECT DISTINCT order_id, coalesce(product_category_name, 'unknown') AS category
        FROM raw_order_items JOIN raw_products USING (product_id)
    )
)
SELECT a.category AS antecedent, b.category AS consequent, count(*) AS pair_baskets,
       a.support AS antecedent_baskets, b.support AS consequent_baskets,
       pair_baskets / a.support AS confidence, confidence / (b.support / a.total) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.category <> b.category
GROUP BY a.category, b.category, a.support, b.support, a.total
HAVING pair_baskets >= 2
