-- include: _candidates batch
SELECT a.payment_id, a.ptp_id AS winner_ptp_id, b.ptp_id AS runner_up_ptp_id,
       CASE WHEN a.ptp_ts <> b.ptp_ts THEN 'ptp_ts' WHEN a.ptp_id <> b.ptp_id THEN 'ptp_id' ELSE 'rule_id' END
           AS decided_by,
       a.user_id = b.user_id AS same_user
FROM ranked a JOIN ranked b ON b.payment_id = a.payment_id AND a.candidate_rank = 1 AND b.candidate_rank = 2
WHERE a.has_priority_credit = b.has_priority_credit AND a.rule_score = b.rule_score AND a.priority = b.priority
