-- include: _candidates batch
SELECT payment_id, matter_id, ptp_id, user_id, rule_id, rule_score, category_id, payment_ts AS ownership_ts,
       amount AS payment_amount, payment_method, is_settlement, has_priority_credit
FROM ranked WHERE candidate_rank = 1
