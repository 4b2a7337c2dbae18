WITH cut AS (SELECT matter_id, max(ptp_ts) AS cutoff_ts FROM promise_feed GROUP BY matter_id)
SELECT c.matter_id, c.cutoff_ts, max(y.amount) AS previous_amount, max(y.payment_ts) AS previous_ts
FROM cut c JOIN payment_feed y ON y.matter_id = c.matter_id AND y.payment_ts < c.cutoff_ts
GROUP BY c.matter_id, c.cutoff_ts
