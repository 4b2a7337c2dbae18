SELECT DISTINCT ptp_id, matter_id, ptp_ts, payment_method, first_payment, monthly_amount, is_settlement, user_id
FROM promise_feed p
WHERE p.matter_id IN (SELECT matter_id FROM matter_arrangements
                      WHERE is_active OR end_ts >= TIMESTAMP '2025-06-17 00:00:00')
