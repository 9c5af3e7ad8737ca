SELECT window_start, category, count(*) AS item_count, sum(price)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, purchase_date - unnest(range(7))::INT AS window_start FROM {{period_sales}})
GROUP BY ALL
