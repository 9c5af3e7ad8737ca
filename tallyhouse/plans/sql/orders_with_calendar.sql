SELECT order_id, purchase_date, calendar.* EXCLUDE (purchase_date)
FROM {{parsed_orders}}
LEFT JOIN {{full_calendar}} AS calendar USING (purchase_date)
