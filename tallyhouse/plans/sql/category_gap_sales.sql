SELECT product_category_name, count(DISTINCT product.product_id) AS product_count,
       count(item.product_id) AS items_sold, count(DISTINCT item.product_id) AS products_sold,
       sum({{money(price)}})::DECIMAL(18, 2) AS revenue, avg({{finite(price)}}) AS avg_price
FROM (FROM raw_products ANTI JOIN category_names USING (product_category_name)) AS product
LEFT JOIN raw_order_items AS item USING (product_id)
GROUP BY ALL
