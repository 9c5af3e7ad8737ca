WITH sold AS (
    SELECT category, month_start, sum(price) AS takings FROM {{period_sales}} GROUP BY ALL
), months AS (
    SELECT category, (DATE '2016-09-01' + to_months(unnest(range(26))::INT))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM sold)
), filled AS (
    SELECT category, month_start, coalesce(takings, 0)::DECIMAL(18, 2) AS revenue
    FROM months LEFT JOIN sold USING (category, month_start)
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(18, 2) AS running_revenue,
       revenue::DOUBLE / nullif(lag(revenue, 1) OVER so_far, 0) - 1 AS month_growth,
       revenue::DOUBLE / nullif(lag(revenue, 12) OVER so_far, 0) - 1 AS year_growth
FROM filled
WINDOW so_far AS (PARTITION BY category ORDER BY month_start)
