SELECT *, count(*) AS row_count FROM (
    SELECT 'raw_orders', 'customer_id', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_customers', 'customer_state', customer_state
    FROM raw_customers ANTI JOIN state_figures ON customer_state = state_code
    UNION ALL
    SELECT 'raw_sellers', 'seller_state', seller_state
    FROM raw_sellers ANTI JOIN state_figures ON seller_state = state_code
    UNION ALL
    SELECT 'raw_products', 'product_category_name', product_category_name
    FROM raw_products ANTI JOIN category_names USING (product_category_name)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', seller_id
    FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_payments', 'order_id', order_id
    FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_reviews', 'order_id', order_id
    FROM raw_reviews ANTI JOIN raw_orders USING (order_id)
) AS orphans (child_table, child_column, key_value)
GROUP BY ALL
