-- include: _candidates batch
-- include: _merge always
SELECT payment_id, action, CASE WHEN action = 'UPDATE' THEN l_user END AS previous_user_id, user_id AS new_user_id,
       CASE WHEN action = 'UPDATE' THEN l_score END AS previous_rule_score, rule_score AS new_rule_score,
       process_version, w_credit AS has_priority_credit
FROM merged WHERE action IS NOT NULL
