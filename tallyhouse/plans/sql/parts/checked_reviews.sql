SELECT * EXCLUDE (source_row) REPLACE (
    {{time(review_creation_date)}} AS review_creation_date,
    {{time(review_answer_timestamp)}} AS review_answer_timestamp
), list_filter([
    if(order_id IS NULL, 'order_id', NULL),
    if(review_score < 1 OR review_score > 5, 'review_score', NULL),
    if(review_creation_date IS NOT NULL AND {{time(review_creation_date)}} IS NULL,
       'review_creation_date', NULL),
    if(review_answer_timestamp IS NOT NULL AND {{time(review_answer_timestamp)}} IS NULL,
       'review_answer_timestamp', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM {{first_reviews}}
