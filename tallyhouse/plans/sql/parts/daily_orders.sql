SELECT purchase_date AS date, count(*) AS orders FROM {{period_orders}} GROUP BY ALL
