-- include: _candidates batch
SELECT o.rule_id,
       (SELECT count(*) FROM ranked r WHERE r.rule_id = o.rule_id) AS candidate_rows,
       (SELECT count(*) FROM ranked r WHERE r.rule_id = o.rule_id AND r.candidate_rank = 1) AS winners,
       (SELECT count(*) FROM ranked r WHERE r.rule_id = o.rule_id AND r.candidate_rank = 1 AND r.same_day_credit)
           AS same_day_wins,
       (SELECT count(*) FROM ranked r WHERE r.rule_id = o.rule_id AND r.candidate_rank = 1 AND r.increase_credit)
           AS increase_wins,
       CAST(coalesce((SELECT sum(r.amount) FROM ranked r WHERE r.rule_id = o.rule_id AND r.candidate_rank = 1), 0)
            AS DECIMAL(28,2)) AS won_amount
FROM (SELECT DISTINCT rule_id FROM ownership_rules) o
