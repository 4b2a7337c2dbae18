-- Shared prelude (not a query): follows _candidates; gates of every distinct promise.
, allp AS (SELECT DISTINCT ptp_id, matter_id, user_id, ptp_ts, first_payment, monthly_amount, payment_method
           FROM promise_feed)
, trace AS (
    SELECT p.ptp_id, p.user_id,
           EXISTS (SELECT 1 FROM matter_arrangements a WHERE a.matter_id = p.matter_id
                   AND (a.is_active OR a.end_ts >= TIMESTAMP '2025-06-17 00:00:00')) AS arrangement_ok,
           EXISTS (SELECT 1 FROM payments y WHERE y.matter_id = p.matter_id
                   AND y.payment_ts BETWEEN p.ptp_ts AND p.ptp_ts + INTERVAL 30 DAY) AS payment_in_window,
           EXISTS (SELECT 1 FROM payments y WHERE y.matter_id = p.matter_id
                   AND y.payment_ts BETWEEN p.ptp_ts AND p.ptp_ts + INTERVAL 30 DAY
                   AND (y.amount >= p.first_payment * 0.8 OR y.amount >= p.monthly_amount * 0.8)) AS amount_ok,
           EXISTS (SELECT 1 FROM method_mappings m
                   WHERE lower(rtrim(m.payment_method, ' ')) = lower(rtrim(p.payment_method, ' '))) AS method_mapped,
           EXISTS (SELECT 1 FROM ranked r WHERE r.ptp_id = p.ptp_id) AS rule_found,
           (SELECT count(*) FROM ranked r WHERE r.ptp_id = p.ptp_id AND r.candidate_rank = 1) AS payments_won
    FROM allp p
)
