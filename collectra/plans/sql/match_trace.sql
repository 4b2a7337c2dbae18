-- include: _candidates batch
-- include: _trace
SELECT ptp_id, user_id, arrangement_ok, payment_in_window, amount_ok, method_mapped, rule_found,
       payments_won > 0 AS won, payments_won
FROM trace
