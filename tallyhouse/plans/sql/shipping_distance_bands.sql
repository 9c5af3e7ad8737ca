WITH centres AS {{zip_centres}},
shipped AS (
    SELECT freight_value, delivery_days,
           2 * 6371 * asin(sqrt(
               sin(radians(a.lat - b.lat) / 2) ^ 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ^ 2
           )) AS km
    FROM raw_order_items
    LEFT JOIN {{parsed_orders}} USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN centres AS a ON a.zip = seller_zip_code_prefix
    LEFT JOIN centres AS b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count,
       avg({{finite(freight_value)}}) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM shipped
GROUP BY band_km
