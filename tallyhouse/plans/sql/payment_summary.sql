SELECT count(*) AS total_payments, count(*) FILTER (paid <= 0) AS zero_or_negative_payments,
       round(min(paid), 2)::DOUBLE AS min_payment, round(max(paid), 2)::DOUBLE AS max_payment,
       round(avg(paid)::DECIMAL(28, 10), 2)::DOUBLE AS avg_payment
FROM (SELECT try_cast(payment_value::VARCHAR AS DECIMAL(28, 10)) AS paid FROM raw_payments)
