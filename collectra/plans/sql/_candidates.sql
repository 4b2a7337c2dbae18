-- Shared prelude (not a query): scored candidates of one batch of all distinct promises.
WITH promises AS (
    SELECT DISTINCT ptp_id, matter_id, ptp_ts, payment_method, first_payment, monthly_amount, is_settlement, user_id
    FROM promise_feed __PROMISE_FILTER__
), payments AS (
    SELECT DISTINCT * FROM payment_feed
), lookup AS (
    SELECT lower(rtrim(m.payment_method, ' ')) AS k, c.category_id, c.priority, c.immediate_credit, c.is_debit_order
    FROM method_mappings m JOIN method_categories c ON c.category_id = m.category_id
), scored AS (
    SELECT y.payment_id, p.ptp_id, r.rule_id, p.matter_id, p.user_id, l.category_id, l.priority, r.rule_score,
           p.ptp_ts, y.payment_ts, y.amount, p.is_settlement, p.payment_method, l.immediate_credit, l.is_debit_order,
           __PREVIOUS__ AS previous_amount
    FROM promises p
    JOIN payments y
      ON y.matter_id = p.matter_id
     AND y.payment_ts >= p.ptp_ts AND y.payment_ts <= p.ptp_ts + INTERVAL 30 DAY
     AND (y.amount >= p.first_payment * 0.8 OR y.amount >= p.monthly_amount * 0.8)
    JOIN lookup l ON l.k = lower(rtrim(p.payment_method, ' '))
    JOIN ownership_rules r
      ON r.is_active AND r.category_id = l.category_id AND r.is_settlement = p.is_settlement
     AND (r.min_amount IS NULL OR y.amount >= r.min_amount)
     AND (r.max_amount IS NULL OR y.amount <= r.max_amount)
    WHERE EXISTS (SELECT 1 FROM matter_arrangements a
                  WHERE a.matter_id = p.matter_id
                    AND (a.is_active OR a.end_ts >= TIMESTAMP '2025-06-17 00:00:00'))
), cands AS (
    SELECT *,
           coalesce(immediate_credit AND CAST(payment_ts AS DATE) = CAST(ptp_ts AS DATE), false) AS same_day_credit,
           coalesce(previous_amount IS NOT NULL AND amount >= previous_amount * 1.2
                    AND amount - previous_amount >= 200.00, false) AS increase_credit
    FROM scored
), ranked AS (
    SELECT *, same_day_credit OR increase_credit AS has_priority_credit,
           row_number() OVER (PARTITION BY payment_id
                              ORDER BY (same_day_credit OR increase_credit) DESC, rule_score DESC, priority ASC,
                                       ptp_ts ASC, ptp_id ASC, rule_id ASC) AS candidate_rank
    FROM cands
)
