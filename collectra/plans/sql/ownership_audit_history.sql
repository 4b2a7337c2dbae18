-- include: _candidates batch
-- include: _merge always
SELECT payment_id, process_version, action,
       CASE WHEN action = 'UPDATE' THEN l_user END AS previous_user_id, user_id AS new_user_id,
       CASE WHEN action = 'UPDATE' THEN l_score END AS previous_rule_score, rule_score AS new_rule_score,
       CASE WHEN action = 'INSERT' THEN 'Initial ownership assignment'
            WHEN w_credit THEN 'Priority credit (immediate or payment increase)'
            WHEN rule_score > l_score THEN 'Higher priority payment method'
            ELSE 'Ownership reassigned' END AS reason,
       user_id AS modified_by, TIMESTAMP '2025-07-01 00:00:00' AS modified_ts
FROM merged WHERE action IS NOT NULL
