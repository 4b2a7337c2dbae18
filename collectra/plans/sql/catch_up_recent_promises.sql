-- include: _candidates batch recent
-- include: _merge always
SELECT payment_id, matter_id, ptp_id, user_id, rule_id, ownership_ts, payment_amount, payment_method,
       is_settlement, rule_score, process_version, is_active
FROM merged
