SELECT *, 100 * amount_paid::DOUBLE / nullif(sum(amount_paid) OVER (PARTITION BY month_start), 0)
              AS amount_pct
FROM (
    SELECT month_start, coalesce(lower(payment_type), 'unknown') AS payment_type,
           count(*) AS payment_count, avg(payment_installments) AS avg_installments,
           sum({{money(payment_value)}})::DECIMAL(18, 2) AS amount_paid
    FROM raw_payments JOIN {{period_orders}} USING (order_id)
    GROUP BY 1, 2
)
