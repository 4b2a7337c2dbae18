-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
, alt AS (
    SELECT c.*, w.is_debit_order AS winner_debit_order,
           (SELECT r.agent_rate FROM rates r
             WHERE r.client_id = c.client_id AND c.cycle_date BETWEEN r.from_date AND r.to_date
             ORDER BY r.from_date DESC, r.to_date DESC, r.agent_rate DESC LIMIT 1) AS rate
    FROM comm c JOIN w ON w.payment_id = c.payment_id
    WHERE c.is_debit_order <> w.is_debit_order
), priced AS (
    SELECT *, CAST(CASE WHEN commissionable_amount * p2 > 2000.00 THEN 2000.00 ELSE commissionable_amount * p2 END
                   AS DECIMAL(18,2)) AS commission_with_winner_method
    FROM (SELECT *, rate * CASE WHEN is_first_payment THEN 1.5 ELSE 1.0 END
                         * CASE WHEN winner_debit_order THEN 1.5 ELSE 1.0 END AS p2 FROM alt)
)
SELECT payment_id, user_id, cycle_date, is_debit_order AS stored_debit_order, winner_debit_order, commission,
       commission_with_winner_method,
       CAST(commission_with_winner_method - commission AS DECIMAL(19,2)) AS difference
FROM priced
