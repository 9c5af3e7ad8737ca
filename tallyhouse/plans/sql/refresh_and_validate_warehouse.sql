WITH orders AS {{load_orders}},
     items AS {{load_order_items}},
     payments AS {{load_payments}},
     reviews AS {{load_reviews}},
     customers AS (FROM raw_customers WHERE {{known_state(customer_state)}}),
     sellers AS (FROM raw_sellers WHERE {{known_state(seller_state)}}),
     products AS {{load_products}},
     points AS {{load_geolocation}}
SELECT * FROM {{verdicts}}
