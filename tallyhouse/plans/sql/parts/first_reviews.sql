SELECT * FROM raw_reviews QUALIFY source_row = min(source_row) OVER (PARTITION BY review_id)
