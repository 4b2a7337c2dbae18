-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT payment_id, user_id, cycle_date, commissionable_amount, final_rate,
       CAST(uncapped AS DECIMAL(18,2)) AS uncapped_commission, commission
FROM comm WHERE uncapped > 2000.00
