-- include: _candidates batch
-- include: _merge always
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
, planned AS (
    SELECT owner_user_id AS user_id, CAST(date_trunc('month', cycle_date) AS DATE) AS cycle_month,
           CAST(coalesce(least(commissionable_amount * p, 2000.00), 0) AS DECIMAL(18,2)) AS before_c,
           CAST(coalesce(least(commissionable_amount * agent_rate * CASE
               WHEN is_first_payment AND is_debit_order THEN 2.00 WHEN is_first_payment OR is_debit_order THEN 1.50
               ELSE 1.00 END, 2000.00), 0) AS DECIMAL(18,2)) AS after_c, agent_rate
    FROM prod
), counted AS (
    SELECT user_id, cycle_month, CASE WHEN agent_rate IS NULL THEN 0 ELSE before_c END AS b,
           CASE WHEN agent_rate IS NULL THEN 0 ELSE after_c END AS a
    FROM planned
)
SELECT user_id, cycle_month, count(*) FILTER (WHERE a <> b) AS changed_payments,
       CAST(sum(b) AS DECIMAL(28,2)) AS before_commission, CAST(sum(a) AS DECIMAL(28,2)) AS after_commission,
       CAST(sum(a) - sum(b) AS DECIMAL(28,2)) AS difference
FROM counted GROUP BY 1, 2 HAVING count(*) FILTER (WHERE a <> b) > 0
