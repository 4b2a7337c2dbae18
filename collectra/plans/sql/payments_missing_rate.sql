-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT client_id, cycle_date, count(*) AS payments,
       CAST(sum(commissionable_amount) AS DECIMAL(28,2)) AS commissionable_total
FROM comm WHERE base_rate IS NULL GROUP BY client_id, cycle_date
