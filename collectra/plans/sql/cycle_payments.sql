-- include: _candidates batch
-- include: _merge always
-- include: _owned
SELECT payment_id, matter_id, client_id, payment_ts, amount, owner_user_id, commissionable_amount
FROM owned WHERE CAST(payment_ts AS DATE) = DATE '2025-06-30'
