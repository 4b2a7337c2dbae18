WITH valid AS (SELECT DISTINCT * FROM promise_feed
               WHERE ptp_id IS NOT NULL AND matter_id IS NOT NULL AND ptp_ts IS NOT NULL AND user_id IS NOT NULL)
SELECT * FROM valid v
WHERE (SELECT count(*) FROM valid w WHERE w.ptp_id = v.ptp_id) = 1
