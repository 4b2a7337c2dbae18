-- Shared prelude (not a query): follows _owned; commission rows of the cycles __FIRST__ .. __LAST__.
, rates AS (SELECT DISTINCT * FROM client_rate_periods)
, cyc AS (
    SELECT o.*, CAST(o.payment_ts AS DATE) AS cycle_date, c.is_debit_order,
           NOT EXISTS (SELECT 1 FROM payments q WHERE q.matter_id = o.matter_id AND q.payment_ts < o.payment_ts
                       AND __KNOWN__)
               AS is_first_payment,
           (SELECT r.agent_rate FROM rates r
             WHERE r.client_id = o.client_id AND CAST(o.payment_ts AS DATE) BETWEEN r.from_date AND r.to_date
             ORDER BY r.from_date DESC, r.to_date DESC, r.agent_rate DESC LIMIT 1) AS agent_rate
    FROM owned o
    JOIN method_mappings mm ON lower(rtrim(mm.payment_method, ' ')) = lower(rtrim(o.ledger_method, ' '))
    JOIN method_categories c ON c.category_id = mm.category_id
    WHERE CAST(o.payment_ts AS DATE) BETWEEN DATE '__FIRST__' AND DATE '__LAST__'
), prod AS (
    SELECT *, agent_rate * CASE WHEN is_first_payment THEN 1.5 ELSE 1.0 END
                         * CASE WHEN is_debit_order THEN 1.5 ELSE 1.0 END AS p
    FROM cyc
), comm AS (
    SELECT payment_id, owner_user_id AS user_id, client_id, payment_ts, amount AS payment_amount,
           commissionable_amount, CAST(agent_rate AS DECIMAL(5,4)) AS base_rate, is_first_payment, is_debit_order,
           CASE WHEN agent_rate IS NOT NULL THEN CAST(1.50 AS DECIMAL(5,2)) END AS activation_multiplier,
           CASE WHEN agent_rate IS NOT NULL THEN CAST(1.50 AS DECIMAL(5,2)) END AS debit_order_multiplier,
           CAST(p AS DECIMAL(5,4)) AS final_rate,
           CAST(CASE WHEN commissionable_amount * p > 2000.00 THEN 2000.00 ELSE commissionable_amount * p END
                AS DECIMAL(18,2)) AS commission,
           TIMESTAMP '2025-07-01 00:00:00' AS calculated_ts, cycle_date,
           commissionable_amount * p AS uncapped
    FROM prod
)
