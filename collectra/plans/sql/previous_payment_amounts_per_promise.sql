WITH promises AS (SELECT DISTINCT ptp_id, matter_id, ptp_ts FROM promise_feed)
SELECT p.ptp_id, p.matter_id, max(y.amount) AS previous_amount, max(y.payment_ts) AS previous_ts
FROM promises p JOIN payment_feed y ON y.matter_id = p.matter_id AND y.payment_ts < p.ptp_ts
GROUP BY p.ptp_id, p.matter_id
