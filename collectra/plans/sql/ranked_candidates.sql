-- include: _candidates batch
SELECT payment_id, ptp_id, rule_id, user_id, has_priority_credit, rule_score, priority, ptp_ts, candidate_rank
FROM ranked
