-- include: _candidates batch
-- include: _merge always
-- include: _owned
SELECT y.payment_id, y.matter_id, y.client_id, y.payment_ts, y.amount, y.loaded_ts,
       CASE WHEN y.matter_id IN (SELECT matter_id FROM promise_feed) THEN o.owner_user_id END AS owner_user_id,
       CASE WHEN y.matter_id IN (SELECT matter_id FROM promise_feed) THEN o.commissionable_amount END
           AS commissionable_amount
FROM payments y LEFT JOIN owned o ON o.payment_id = y.payment_id
