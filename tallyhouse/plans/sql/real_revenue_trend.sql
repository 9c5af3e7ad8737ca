WITH daily AS (
    SELECT purchase_date AS date, sum(price) AS takings FROM {{period_sales}} GROUP BY ALL
), inflation AS (
    SELECT date AS since, value FROM {{feed_elements}}
    WHERE series_name = 'ipca_inflation' AND date IS NOT NULL AND isfinite(value)
    QUALIFY position = max(position) OVER (PARTITION BY date)
), monthly AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
           sum(coalesce(takings, 0))::DECIMAL(18, 2) AS revenue,
           sum(coalesce(takings, 0) / nullif(usd_brl_rate, 0)) AS revenue_usd,
           1 + arg_max(coalesce(inflation.value, ipca_inflation), date) / 100 AS growth
    FROM {{build_economic_indicators}} LEFT JOIN daily USING (date)
    ASOF LEFT JOIN inflation ON date >= since
    GROUP BY ALL
)
SELECT *, revenue / price_index AS real_revenue FROM (
    SELECT * EXCLUDE (growth), product(growth) OVER (ORDER BY month_start) AS price_index
    FROM monthly
)
