-- include: _candidates batch
-- include: _merge always
-- include: _owned
SELECT o.payment_id, o.owner_user_id AS user_id, o.client_id, o.payment_ts, o.amount, o.commissionable_amount,
       o.ledger_method, c.category_id, c.is_debit_order
FROM owned o
JOIN method_mappings mm ON lower(rtrim(mm.payment_method, ' ')) = lower(rtrim(o.ledger_method, ' '))
JOIN method_categories c ON c.category_id = mm.category_id
WHERE CAST(o.payment_ts AS DATE) = DATE '2025-06-30'
