-- include: _candidates batch
SELECT payment_id, ptp_id, rule_id, matter_id, user_id, category_id, priority, rule_score, ptp_ts, payment_ts,
       amount, is_settlement, previous_amount, same_day_credit, increase_credit, has_priority_credit
FROM ranked
