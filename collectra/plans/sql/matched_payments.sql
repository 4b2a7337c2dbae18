WITH promises AS (SELECT DISTINCT ptp_id, matter_id, ptp_ts, first_payment, monthly_amount, user_id FROM promise_feed),
     payments AS (SELECT DISTINCT payment_id, matter_id, payment_ts, amount FROM payment_feed)
SELECT p.ptp_id, y.payment_id, p.matter_id, p.user_id, p.ptp_ts, y.payment_ts, y.amount
FROM promises p
JOIN payments y ON y.matter_id = p.matter_id AND y.payment_ts BETWEEN p.ptp_ts AND p.ptp_ts + INTERVAL 30 DAY
WHERE (y.amount >= p.first_payment * 0.8 OR y.amount >= p.monthly_amount * 0.8)
  AND EXISTS (SELECT 1 FROM matter_arrangements a WHERE a.matter_id = p.matter_id
              AND (a.is_active OR a.end_ts >= TIMESTAMP '2025-06-17 00:00:00'))
