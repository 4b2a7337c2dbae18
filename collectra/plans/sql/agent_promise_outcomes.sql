-- include: _candidates batch
-- include: _trace
SELECT t.user_id, count(*) AS promises, count(*) FILTER (WHERE arrangement_ok) AS eligible_promises,
       count(*) FILTER (WHERE arrangement_ok AND amount_ok) AS honoured_promises,
       count(*) FILTER (WHERE payments_won > 0) AS winning_promises,
       (SELECT count(*) FROM ranked r WHERE r.candidate_rank = 1 AND r.user_id = t.user_id) AS payments_won,
       CAST(coalesce((SELECT sum(r.amount) FROM ranked r WHERE r.candidate_rank = 1 AND r.user_id = t.user_id), 0)
            AS DECIMAL(28,2)) AS amount_won
FROM trace t GROUP BY t.user_id
