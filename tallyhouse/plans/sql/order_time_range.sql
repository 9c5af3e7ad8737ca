SELECT count(*) AS order_count, count(order_purchase_timestamp) AS timed_orders,
       min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest,
       floor(epoch(latest - earliest) / 86400)::INT AS span_days,
       round(span_days / 365.25, 1)::DOUBLE AS span_years
FROM {{parsed_orders}}
