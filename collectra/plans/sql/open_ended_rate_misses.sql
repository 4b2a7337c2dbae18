-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
, hit AS (
    SELECT c.payment_id, c.user_id, c.client_id, c.cycle_date, c.commissionable_amount, r.agent_rate AS open_rate,
           r.from_date AS open_from,
           row_number() OVER (PARTITION BY c.payment_id ORDER BY r.from_date DESC, r.agent_rate DESC) AS rn
    FROM comm c JOIN rates r ON r.client_id = c.client_id AND r.to_date IS NULL AND r.from_date <= c.cycle_date
    WHERE c.base_rate IS NULL
)
SELECT payment_id, user_id, client_id, cycle_date, commissionable_amount, open_rate, open_from FROM hit WHERE rn = 1
