SELECT * REPLACE ({{time(shipping_limit_date)}} AS shipping_limit_date), list_filter([
    if(count(*) OVER (PARTITION BY order_id, order_item_id) > 1, 'primary_key', NULL),
    if(shipping_limit_date IS NOT NULL AND {{time(shipping_limit_date)}} IS NULL,
       'shipping_limit_date', NULL),
    if(product_id IS NULL OR product_id IN (SELECT product_id FROM {{load_products}}),
       NULL, 'product_id'),
    if(seller_id IS NULL
       OR seller_id IN (SELECT seller_id FROM raw_sellers WHERE {{known_state(seller_state)}}),
       NULL, 'seller_id')
], lambda reason: reason IS NOT NULL) AS reasons
FROM raw_order_items
