-- include: _candidates batch
, top AS (SELECT payment_id, user_id AS wu, rule_score AS ws FROM ranked WHERE candidate_rank = 1)
, rival AS (
    SELECT r.payment_id, r.user_id, r.rule_score, r.candidate_rank,
           row_number() OVER (PARTITION BY r.payment_id ORDER BY r.candidate_rank) AS k
    FROM ranked r JOIN top t ON t.payment_id = r.payment_id WHERE r.user_id <> t.wu
)
SELECT r.payment_id, count(*) AS candidates, count(DISTINCT r.user_id) AS users, t.wu AS winner_user_id,
       t.ws AS winner_score, v.user_id AS runner_up_user_id, v.rule_score AS runner_up_score,
       CAST(v.candidate_rank AS INTEGER) AS runner_up_rank
FROM ranked r JOIN top t ON t.payment_id = r.payment_id
LEFT JOIN rival v ON v.payment_id = r.payment_id AND v.k = 1
GROUP BY r.payment_id, t.wu, t.ws, v.user_id, v.rule_score, v.candidate_rank
HAVING count(DISTINCT r.user_id) >= 2
