WITH valid AS (SELECT DISTINCT * FROM payment_feed
               WHERE payment_id IS NOT NULL AND payment_ts IS NOT NULL AND amount IS NOT NULL)
SELECT * FROM valid v
WHERE (SELECT count(*) FROM valid w WHERE w.payment_id = v.payment_id) = 1
