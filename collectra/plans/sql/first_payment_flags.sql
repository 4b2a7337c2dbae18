WITH payments AS (SELECT DISTINCT * FROM payment_feed)
SELECT p.payment_id, p.matter_id, p.payment_ts,
       NOT EXISTS (SELECT 1 FROM payments q WHERE q.matter_id = p.matter_id AND q.payment_ts < p.payment_ts)
           AS is_first_payment
FROM payments p
