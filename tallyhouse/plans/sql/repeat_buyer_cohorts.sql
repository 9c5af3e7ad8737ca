WITH bought AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM {{period_orders}} JOIN raw_customers USING (customer_id)
    WHERE customer_unique_id NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_month, datediff('month', cohort_month, month_start)::INT AS months_since,
       count(*) AS order_count, count(DISTINCT customer_unique_id) AS active_buyers, cohort_size,
       100 * active_buyers / cohort_size AS retention_pct
FROM bought JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
