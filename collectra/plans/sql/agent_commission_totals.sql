-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT user_id, CAST(date_trunc('month', cycle_date) AS DATE) AS cycle_month, count(*) AS payments,
       count(*) FILTER (WHERE is_first_payment) AS first_payments,
       count(*) FILTER (WHERE is_debit_order) AS debit_order_payments,
       count(*) FILTER (WHERE uncapped > 2000.00) AS capped_payments,
       count(*) FILTER (WHERE base_rate IS NULL) AS rateless_payments,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28,2)) AS total_commission
FROM comm GROUP BY 1, 2
