-- Shared prelude (not a query): follows _candidates; merges the winners into the stored ledger.
, w AS (
    SELECT payment_id, matter_id, ptp_id, user_id, rule_id, rule_score, payment_ts AS ownership_ts,
           amount AS payment_amount, payment_method, is_settlement, has_priority_credit, is_debit_order
    FROM ranked WHERE candidate_rank = 1
), j AS (
    SELECT w.payment_id AS w_pid, w.matter_id AS w_matter, w.ptp_id AS w_ptp, w.user_id AS w_user,
           w.rule_id AS w_rule, w.rule_score AS w_score, w.ownership_ts AS w_ts, w.payment_amount AS w_amt,
           w.payment_method AS w_method, w.is_settlement AS w_settle, w.has_priority_credit AS w_credit,
           l.payment_id AS l_pid, l.matter_id AS l_matter, l.ptp_id AS l_ptp, l.user_id AS l_user,
           l.rule_id AS l_rule, l.ownership_ts AS l_ts, l.payment_amount AS l_amt, l.payment_method AS l_method,
           l.is_settlement AS l_settle, l.rule_score AS l_score, l.process_version AS l_ver, l.is_active AS l_active
    FROM ownership_ledger l FULL OUTER JOIN w ON w.payment_id = l.payment_id
), a AS (
    SELECT *, CASE WHEN l_pid IS NULL THEN 'INSERT'
                   WHEN w_pid IS NOT NULL AND (__TAKEOVER__) THEN 'UPDATE' END AS action
    FROM j
), merged AS (
    SELECT coalesce(l_pid, w_pid) AS payment_id,
           CASE WHEN action = 'INSERT' THEN w_matter ELSE l_matter END AS matter_id,
           CASE WHEN action = 'INSERT' THEN w_ptp ELSE l_ptp END AS ptp_id,
           CASE WHEN action IS NOT NULL THEN w_user ELSE l_user END AS user_id,
           CASE WHEN action IS NOT NULL THEN w_rule ELSE l_rule END AS rule_id,
           CASE WHEN action IS NOT NULL THEN w_ts ELSE l_ts END AS ownership_ts,
           CASE WHEN action = 'INSERT' THEN w_amt ELSE l_amt END AS payment_amount,
           CASE WHEN action = 'INSERT' THEN w_method ELSE l_method END AS payment_method,
           CASE WHEN action = 'INSERT' THEN w_settle ELSE l_settle END AS is_settlement,
           CASE WHEN action IS NOT NULL THEN w_score ELSE l_score END AS rule_score,
           CASE WHEN action = 'INSERT' THEN 1 WHEN action = 'UPDATE' THEN l_ver + 1 ELSE l_ver END AS process_version,
           CASE WHEN action = 'INSERT' THEN true ELSE l_active END AS is_active,
           action, l_user, l_score, coalesce(w_credit, false) AS w_credit, l_ptp, w_ptp, l_method, w_method,
           l_settle, w_settle
    FROM a
)
