WITH volume AS (
    SELECT seller_id, count(*) AS items, sum({{money(price)}}) AS takings,
           count(DISTINCT order_id) AS orders
    FROM raw_order_items GROUP BY seller_id
), served AS (
    SELECT DISTINCT seller_id, order_id FROM raw_order_items
), punctuality AS (
    SELECT seller_id, 100 * avg(on_time_delivery) AS on_time_pct
    FROM served JOIN {{parsed_orders}} USING (order_id) GROUP BY seller_id
), opinions AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score
    FROM served JOIN {{first_reviews}} USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT seller_id, coalesce(items, 0) AS item_count, coalesce(takings, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(orders, 0) AS order_count, on_time_pct, coalesce(reviews, 0) AS review_count,
       avg_review_score
FROM raw_sellers
LEFT JOIN volume USING (seller_id)
LEFT JOIN punctuality USING (seller_id)
LEFT JOIN opinions USING (seller_id)
