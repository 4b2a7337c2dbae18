-- include: _candidates batch
, pl AS (SELECT DISTINCT ptp_id, loaded_ts FROM promise_feed)
, yl AS (SELECT DISTINCT payment_id, loaded_ts FROM payment_feed)
SELECT r.ptp_id, r.payment_id, pl.loaded_ts AS promise_loaded_ts, yl.loaded_ts AS payment_loaded_ts,
       max(r.rule_score) AS rule_score
FROM ranked r JOIN pl ON pl.ptp_id = r.ptp_id JOIN yl ON yl.payment_id = r.payment_id
WHERE yl.loaded_ts >= CAST(CAST(pl.loaded_ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2, 3, 4
