WITH orders AS {{parsed_orders}},
     items AS (FROM raw_order_items),
     payments AS (FROM raw_payments),
     reviews AS {{first_reviews}},
     customers AS (FROM raw_customers),
     sellers AS (FROM raw_sellers),
     products AS (
         SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name
         FROM raw_products
     ),
     points AS (SELECT DISTINCT * FROM raw_geolocation)
SELECT * FROM {{verdicts}}
