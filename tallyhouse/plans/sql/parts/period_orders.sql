SELECT *, date_trunc('month', purchase_date)::DATE AS month_start
FROM {{parsed_orders}}
WHERE {{in_period(purchase_date)}}
