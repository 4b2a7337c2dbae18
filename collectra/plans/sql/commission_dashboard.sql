WITH payments AS (SELECT DISTINCT * FROM payment_feed), merged AS (SELECT * FROM ownership_ledger)
-- include: _owned
-- include: _commission 2025-01-01 2025-06-30
SELECT user_id, cycle_date AS pay_date, count(*) AS payments, CAST(sum(payment_amount) AS DECIMAL(28,2)) AS collected,
       CAST(sum(coalesce(commission, 0)) AS DECIMAL(28,2)) AS commission,
       count(*) FILTER (WHERE (SELECT count(DISTINCT h.new_user_id) FROM ownership_history h
                               WHERE h.payment_id = comm.payment_id) >= 2) AS disputed_payments
FROM comm GROUP BY 1, 2
