-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT client_id, CAST(date_trunc('month', cycle_date) AS DATE) AS cycle_month, count(*) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(28,2)) AS amount_total,
       CAST(sum(commissionable_amount) AS DECIMAL(28,2)) AS commissionable_total,
       CAST(coalesce(sum(commission), 0) AS DECIMAL(28,2)) AS commission_total
FROM comm GROUP BY 1, 2
