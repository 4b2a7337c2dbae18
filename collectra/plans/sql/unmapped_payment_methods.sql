WITH promises AS (SELECT DISTINCT ptp_id, matter_id, payment_method FROM promise_feed)
SELECT payment_method, count(DISTINCT ptp_id) AS promises, count(DISTINCT matter_id) AS matters
FROM promises p
WHERE NOT EXISTS (SELECT 1 FROM method_mappings m
                  WHERE lower(rtrim(m.payment_method, ' ')) = lower(rtrim(p.payment_method, ' ')))
GROUP BY payment_method
