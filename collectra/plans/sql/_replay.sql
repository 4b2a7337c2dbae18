-- Shared prelude (not a query): daily load-day batches over the whole promise feed, each with
-- run date = the next midnight and only payments loaded before it, folded payment by payment.
WITH RECURSIVE pf AS (
    SELECT DISTINCT ptp_id, matter_id, ptp_ts, payment_method, first_payment, monthly_amount, is_settlement,
           user_id, loaded_ts
    FROM promise_feed
), bp AS (
    SELECT *, CAST(loaded_ts AS DATE) AS batch_date FROM pf
    QUALIFY row_number() OVER (PARTITION BY ptp_id ORDER BY loaded_ts) = 1
), payments AS (
    SELECT DISTINCT * FROM payment_feed
), lookup AS (
    SELECT lower(rtrim(m.payment_method, ' ')) AS k, c.category_id, c.priority, c.immediate_credit
    FROM method_mappings m JOIN method_categories c ON c.category_id = m.category_id
), scored AS (
    SELECT p.batch_date, y.payment_id, p.ptp_id, r.rule_id, p.matter_id, p.user_id, l.priority, r.rule_score,
           p.ptp_ts, y.payment_ts, y.amount, p.is_settlement, p.payment_method, l.immediate_credit,
           (SELECT max(x.amount) FROM payments x
             WHERE x.matter_id = p.matter_id AND CAST(x.loaded_ts AS DATE) <= p.batch_date
               AND x.payment_ts < (SELECT max(q.ptp_ts) FROM bp q
                                    WHERE q.matter_id = p.matter_id AND q.batch_date = p.batch_date))
               AS previous_amount
    FROM bp p
    JOIN payments y
      ON y.matter_id = p.matter_id
     AND y.payment_ts >= p.ptp_ts AND y.payment_ts <= p.ptp_ts + INTERVAL 30 DAY
     AND (y.amount >= p.first_payment * 0.8 OR y.amount >= p.monthly_amount * 0.8)
     AND CAST(y.loaded_ts AS DATE) <= p.batch_date
    JOIN lookup l ON l.k = lower(rtrim(p.payment_method, ' '))
    JOIN ownership_rules r
      ON r.is_active AND r.category_id = l.category_id AND r.is_settlement = p.is_settlement
     AND (r.min_amount IS NULL OR y.amount >= r.min_amount)
     AND (r.max_amount IS NULL OR y.amount <= r.max_amount)
    WHERE EXISTS (SELECT 1 FROM matter_arrangements a
                  WHERE a.matter_id = p.matter_id
                    AND (a.is_active OR a.end_ts >= CAST(p.batch_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 14 DAY))
), credited AS (
    SELECT *,
           coalesce(immediate_credit AND CAST(payment_ts AS DATE) = CAST(ptp_ts AS DATE), false)
           OR coalesce(previous_amount IS NOT NULL AND amount >= previous_amount * 1.2
                       AND amount - previous_amount >= 200.00, false) AS credit
    FROM scored
), win AS (
    SELECT * FROM credited
    QUALIFY row_number() OVER (PARTITION BY batch_date, payment_id
                               ORDER BY credit DESC, rule_score DESC, priority ASC, ptp_ts ASC, ptp_id ASC,
                                        rule_id ASC) = 1
), ev AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY batch_date) AS k FROM win
), fold AS (
    SELECT e.payment_id, CAST(0 AS BIGINT) AS k, l.payment_id IS NOT NULL AS present,
           l.matter_id, l.ptp_id, l.user_id, l.rule_id, l.ownership_ts, l.payment_amount, l.payment_method,
           l.is_settlement, l.rule_score, l.process_version AS version, l.is_active,
           CAST(NULL AS VARCHAR) AS action, CAST(NULL AS BIGINT) AS prev_user, CAST(NULL AS INTEGER) AS prev_score,
           false AS credit, CAST(NULL AS DATE) AS batch_date
    FROM (SELECT DISTINCT payment_id FROM ev) e LEFT JOIN ownership_ledger l ON l.payment_id = e.payment_id
    UNION ALL
    SELECT f.payment_id, e.k, true,
           CASE WHEN NOT f.present THEN e.matter_id ELSE f.matter_id END,
           CASE WHEN NOT f.present THEN e.ptp_id ELSE f.ptp_id END,
           CASE WHEN NOT f.present OR x.upd THEN e.user_id ELSE f.user_id END,
           CASE WHEN NOT f.present OR x.upd THEN e.rule_id ELSE f.rule_id END,
           CASE WHEN NOT f.present OR x.upd THEN e.payment_ts ELSE f.ownership_ts END,
           CASE WHEN NOT f.present THEN e.amount ELSE f.payment_amount END,
           CASE WHEN NOT f.present THEN e.payment_method ELSE f.payment_method END,
           CASE WHEN NOT f.present THEN e.is_settlement ELSE f.is_settlement END,
           CASE WHEN NOT f.present OR x.upd THEN e.rule_score ELSE f.rule_score END,
           CASE WHEN NOT f.present THEN 1 WHEN x.upd THEN f.version + 1 ELSE f.version END,
           CASE WHEN NOT f.present THEN true ELSE f.is_active END,
           CASE WHEN NOT f.present THEN 'INSERT' WHEN x.upd THEN 'UPDATE' END,
           CASE WHEN x.upd THEN f.user_id END,
           CASE WHEN x.upd THEN f.rule_score END,
           e.credit, e.batch_date
    FROM fold f
    JOIN ev e ON e.payment_id = f.payment_id AND e.k = f.k + 1
    CROSS JOIN LATERAL (
        SELECT f.present AND coalesce(e.user_id <> f.user_id OR e.rule_score > f.rule_score
                                      OR (e.credit AND e.rule_score >= f.rule_score) OR e.rule_id <> f.rule_id,
                                      false) AS upd
    ) x
), hist AS (
    SELECT payment_id, version AS process_version, action, prev_user AS previous_user_id, user_id AS new_user_id,
           prev_score AS previous_rule_score, rule_score AS new_rule_score,
           CASE WHEN action = 'INSERT' THEN 'Initial ownership assignment'
                WHEN credit THEN 'Priority credit (immediate or payment increase)'
                WHEN rule_score > prev_score THEN 'Higher priority payment method'
                ELSE 'Ownership reassigned' END AS reason,
           user_id AS modified_by, CAST(batch_date AS TIMESTAMP) + INTERVAL 1 DAY AS modified_ts, batch_date
    FROM fold WHERE action IS NOT NULL
), final AS (
    SELECT payment_id, matter_id, ptp_id, user_id, rule_id, ownership_ts, payment_amount, payment_method,
           is_settlement, rule_score, version AS process_version, is_active
    FROM fold QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY k DESC) = 1
    UNION ALL
    SELECT * FROM ownership_ledger WHERE payment_id NOT IN (SELECT payment_id FROM ev)
)
