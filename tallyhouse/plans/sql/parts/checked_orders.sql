SELECT *, list_filter([
    if(coalesce(customer_id IN (
        SELECT customer_id FROM raw_customers WHERE {{known_state(customer_state)}}
    ), false), NULL, 'customer_id'),
    if({{allowed_status(order_status)}}, NULL, 'order_status'),
    if(purchase_date BETWEEN '2016-01-01' AND '2018-12-30', NULL, 'order_purchase_timestamp'),
    if(delivery_days > 365, 'delivery_days', NULL),
    if(abs(delivery_vs_estimate) > 365, 'delivery_vs_estimate', NULL)
], lambda reason: reason IS NOT NULL) AS reasons
FROM {{parsed_orders}}
