-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT payment_id, user_id, client_id, payment_ts, payment_amount, commissionable_amount, base_rate,
       is_first_payment, is_debit_order, activation_multiplier, debit_order_multiplier, final_rate, commission,
       calculated_ts, cycle_date
FROM comm
