SELECT review_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT review_score) AS score_count,
       count(DISTINCT review_comment_message) AS message_count,
       count(DISTINCT review_creation_date) AS creation_date_count,
       min(source_row) AS kept_source_row, first(order_id ORDER BY source_row) AS kept_order_id
FROM raw_reviews
GROUP BY review_id
HAVING row_count > 1
