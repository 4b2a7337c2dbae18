-- include: _replay
, a_scored AS (
    SELECT y.payment_id, p.ptp_id, r.rule_id, p.user_id, l.priority, r.rule_score, p.ptp_ts, y.payment_ts,
           y.amount, l.immediate_credit,
           (SELECT max(x.amount) FROM payments x WHERE x.matter_id = p.matter_id
               AND x.payment_ts < (SELECT max(q.ptp_ts) FROM pf q WHERE q.matter_id = p.matter_id)) AS previous_amount
    FROM pf p
    JOIN payments y
      ON y.matter_id = p.matter_id
     AND y.payment_ts >= p.ptp_ts AND y.payment_ts <= p.ptp_ts + INTERVAL 30 DAY
     AND (y.amount >= p.first_payment * 0.8 OR y.amount >= p.monthly_amount * 0.8)
    JOIN lookup l ON l.k = lower(rtrim(p.payment_method, ' '))
    JOIN ownership_rules r
      ON r.is_active AND r.category_id = l.category_id AND r.is_settlement = p.is_settlement
     AND (r.min_amount IS NULL OR y.amount >= r.min_amount)
     AND (r.max_amount IS NULL OR y.amount <= r.max_amount)
    WHERE EXISTS (SELECT 1 FROM matter_arrangements a WHERE a.matter_id = p.matter_id
                  AND (a.is_active OR a.end_ts >= TIMESTAMP '2025-06-17 00:00:00'))
), a_win AS (
    SELECT *, coalesce(immediate_credit AND CAST(payment_ts AS DATE) = CAST(ptp_ts AS DATE), false)
              OR coalesce(previous_amount IS NOT NULL AND amount >= previous_amount * 1.2
                          AND amount - previous_amount >= 200.00, false) AS credit
    FROM a_scored
    QUALIFY row_number() OVER (PARTITION BY payment_id
                               ORDER BY credit DESC, rule_score DESC, priority ASC, ptp_ts ASC, ptp_id ASC,
                                        rule_id ASC) = 1
), a_ledger AS (
    SELECT coalesce(l.payment_id, w.payment_id) AS payment_id,
           CASE WHEN l.payment_id IS NULL OR (w.payment_id IS NOT NULL AND (w.user_id <> l.user_id
                     OR w.rule_score > l.rule_score OR (w.credit AND w.rule_score >= l.rule_score)
                     OR w.rule_id <> l.rule_id)) THEN w.user_id ELSE l.user_id END AS user_id,
           CASE WHEN l.payment_id IS NULL OR (w.payment_id IS NOT NULL AND (w.user_id <> l.user_id
                     OR w.rule_score > l.rule_score OR (w.credit AND w.rule_score >= l.rule_score)
                     OR w.rule_id <> l.rule_id)) THEN w.rule_id ELSE l.rule_id END AS rule_id,
           CASE WHEN l.payment_id IS NULL THEN 1
                WHEN w.payment_id IS NOT NULL AND (w.user_id <> l.user_id OR w.rule_score > l.rule_score
                     OR (w.credit AND w.rule_score >= l.rule_score) OR w.rule_id <> l.rule_id)
                THEN l.process_version + 1 ELSE l.process_version END AS process_version
    FROM ownership_ledger l FULL OUTER JOIN a_win w ON w.payment_id = l.payment_id
)
SELECT coalesce(a.payment_id, b.payment_id) AS payment_id, a.user_id AS a_user_id, b.user_id AS b_user_id,
       a.rule_id AS a_rule_id, b.rule_id AS b_rule_id, a.process_version AS a_process_version,
       b.process_version AS b_process_version
FROM a_ledger a FULL OUTER JOIN final b ON a.payment_id = b.payment_id
WHERE a.user_id IS DISTINCT FROM b.user_id OR a.rule_id IS DISTINCT FROM b.rule_id
   OR a.process_version IS DISTINCT FROM b.process_version
