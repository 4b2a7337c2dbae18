-- include: _candidates batch
-- include: _merge always
SELECT y.payment_id, y.matter_id, m.user_id, y.payment_ts, y.amount
FROM payments y JOIN merged m ON m.payment_id = y.payment_id
WHERE NOT EXISTS (SELECT 1 FROM matter_balances b WHERE b.matter_id = y.matter_id)
