-- include: _replay
SELECT payment_id, process_version, action, previous_user_id, new_user_id, previous_rule_score, new_rule_score,
       reason, modified_by, modified_ts
FROM hist
