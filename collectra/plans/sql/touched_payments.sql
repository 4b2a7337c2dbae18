SELECT DISTINCT y.*
FROM payment_feed y
WHERE y.matter_id IN (SELECT matter_id FROM promise_feed)
