-- include: _candidates batch
-- include: _merge always
SELECT user_id, count(*) AS owned_payments, CAST(sum(payment_amount) AS DECIMAL(28,2)) AS owned_amount,
       count(*) FILTER (WHERE is_settlement) AS settlement_payments,
       count(*) FILTER (WHERE action = 'INSERT') AS inserted_payments,
       count(*) FILTER (WHERE action = 'UPDATE' AND l_user <> user_id) AS gained_payments
FROM merged GROUP BY user_id
