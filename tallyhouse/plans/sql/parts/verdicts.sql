-- Expects orders, items, payments, reviews, customers, sellers, products and points in scope.
WITH sizes (subject, observed, needed) AS (
    VALUES ('dim_product_categories', (SELECT count(*) FROM {{extended_categories}}), 70),
           ('dim_customers', (SELECT count(*) FROM customers), 90000),
           ('fact_orders', (SELECT count(*) FROM orders), 90000),
           ('dim_reviews', (SELECT count(*) FROM reviews), 90000),
           ('dim_sellers', (SELECT count(*) FROM sellers), 3000),
           ('dim_products', (SELECT count(*) FROM products), 30000),
           ('dim_order_items', (SELECT count(*) FROM items), 100000),
           ('dim_payments', (SELECT count(*) FROM payments), 100000),
           ('dim_holidays', (SELECT count(*) FROM {{period_dates}}), 700),
           ('dim_economic_indicators', (SELECT count(*) FROM {{period_dates}}), 700),
           ('dim_geolocation', (SELECT count(*) FROM points), 700000),
           ('vw_order_analysis', (SELECT count(*) FROM orders), 0),
           ('vw_regional_performance', (SELECT count(*) FROM state_figures), 0)
), faults (check_name, subject, observed) AS (
    VALUES ('orphans', 'fact_orders.customer_id',
            (SELECT count(*) FROM orders ANTI JOIN customers USING (customer_id))),
           ('orphans', 'dim_customers.customer_state',
            (SELECT count(*) FROM customers
             ANTI JOIN state_figures ON customer_state = state_code)),
           ('orphans', 'dim_sellers.seller_state',
            (SELECT count(*) FROM sellers ANTI JOIN state_figures ON seller_state = state_code)),
           ('orphans', 'dim_products.product_category_name',
            (SELECT count(*) FROM products
             ANTI JOIN {{extended_categories}} USING (product_category_name))),
           ('orphans', 'dim_order_items.product_id',
            (SELECT count(*) FROM items ANTI JOIN products USING (product_id))),
           ('orphans', 'dim_order_items.seller_id',
            (SELECT count(*) FROM items ANTI JOIN sellers USING (seller_id))),
           ('orphans', 'dim_order_items.order_id',
            (SELECT count(*) FROM items ANTI JOIN orders USING (order_id))),
           ('orphans', 'dim_payments.order_id',
            (SELECT count(*) FROM payments ANTI JOIN orders USING (order_id))),
           ('orphans', 'dim_reviews.order_id',
            (SELECT count(*) FROM reviews ANTI JOIN orders USING (order_id))),
           ('nulls', 'fact_orders.customer_id', (SELECT count(*) - count(customer_id) FROM orders)),
           ('nulls', 'fact_orders.order_status',
            (SELECT count(*) - count(order_status) FROM orders)),
           ('nulls', 'fact_orders.order_purchase_timestamp',
            (SELECT count(*) - count(order_purchase_timestamp) FROM orders)),
           ('nulls', 'dim_products.product_category_name',
            (SELECT count(*) - count(product_category_name) FROM products)),
           ('nulls', 'dim_customers.customer_state',
            (SELECT count(*) - count(customer_state) FROM customers)),
           ('duplicates', 'fact_orders.order_id',
            (SELECT count(*) - count(DISTINCT order_id) FROM orders)),
           ('duplicates', 'dim_reviews.review_id',
            (SELECT count(*) - count(DISTINCT review_id) FROM reviews)),
           ('duplicates', 'dim_products.product_id',
            (SELECT count(*) - count(DISTINCT product_id) FROM products)),
           ('range', 'dim_reviews.review_score',
            (SELECT count(*) FROM reviews WHERE review_score < 1 OR review_score > 5))
)
SELECT *, if(observed = 0, 'PASS', 'FAIL') AS status FROM faults
UNION ALL
SELECT 'row_count', subject, observed, if(observed > needed, 'PASS', 'FAIL') FROM sizes
UNION ALL
SELECT 'row_count', 'dim_states', count(*), if(count(*) = 27, 'PASS', 'FAIL') FROM state_figures
UNION ALL
SELECT 'range', 'fact_orders.delivery_days', count(*), if(count(*) < 100, 'PASS', 'REVIEW')
FROM orders WHERE delivery_days > 100
UNION ALL
SELECT 'range', 'fact_orders.order_purchase_timestamp', count(*), if(count(*) = 0, 'PASS', 'REVIEW')
FROM orders WHERE order_purchase_timestamp::DATE NOT BETWEEN '2016-01-01' AND '2019-12-30'
