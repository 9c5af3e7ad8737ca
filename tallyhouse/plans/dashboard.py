"""SQL reports that query a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.warehouse.store import query_warehouse

# Pre-aggregate items, payments and reviews per order to avoid join fan-out.
REGIONAL_DASHBOARD = """
WITH parts AS (
    SELECT order_id, price, NULL AS paid, NULL AS score FROM dim_order_items
    UNION ALL SELECT order_id, NULL, payment_value, NULL FROM dim_payments
    UNION ALL SELECT order_id, NULL, NULL, review_score FROM dim_reviews
), per_order AS (
    SELECT order_id, sum(score) AS scores, count(score) AS reviews,
        sum(CAST(IF(abs(price) < double('inf'), price, NULL) AS decimal(18,2))) AS revenue,
        sum(CAST(IF(abs(paid) < double('inf'), paid, NULL) AS decimal(18,2))) AS paid
    FROM parts GROUP BY order_id
)
SELECT trunc(order_date, 'month') AS month_start, region, count(*) AS order_count,
    count(DISTINCT customer_unique_id) AS buyer_count,
    CAST(coalesce(sum(revenue), 0) AS decimal(18,2)) AS revenue,
    CAST(coalesce(sum(paid), 0) AS decimal(18,2)) AS amount_paid,
    avg(delivery_days) AS avg_delivery_days, 100 * avg(on_time_delivery) AS on_time_pct,
    try_divide(sum(scores), sum(reviews)) AS avg_review_score
FROM vw_order_analysis JOIN dim_customers USING (customer_id) LEFT JOIN per_order USING (order_id)
GROUP BY ALL
"""


def regional_dashboard(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report monthly sales, payments, on-time delivery rate and review scores by region."""
    return query_warehouse(spark, warehouse_dir, REGIONAL_DASHBOARD)
