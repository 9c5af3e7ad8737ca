WITH sold AS (
    SELECT coalesce(product_category_name, 'unknown') AS category, product_id,
           count(*) AS item_count, sum({{money(price)}})::DECIMAL(18, 2) AS revenue
    FROM raw_order_items JOIN raw_products USING (product_id)
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, item_count, revenue,
       100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_pct
FROM sold
QUALIFY place <= 10
