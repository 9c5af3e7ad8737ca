SELECT order_id, customer_id, purchase_date, month_start,
       coalesce(product_category_name, 'unknown') AS category,
       {{money(price)}} AS price, {{money(freight_value)}} AS freight
FROM raw_order_items
JOIN {{period_orders}} USING (order_id)
LEFT JOIN raw_products USING (product_id)
