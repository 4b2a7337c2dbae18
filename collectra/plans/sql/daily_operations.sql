-- include: _replay
-- include: _as_deployed
-- include: _commission 2025-01-01 2025-06-30 loaded
SELECT payment_id, user_id, client_id, payment_ts, payment_amount, commissionable_amount, base_rate,
       is_first_payment, is_debit_order, activation_multiplier, debit_order_multiplier, final_rate, commission,
       CAST(cycle_date AS TIMESTAMP) + INTERVAL 1 DAY AS calculated_ts, cycle_date
FROM comm
