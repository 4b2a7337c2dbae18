WITH payments AS (SELECT DISTINCT * FROM payment_feed)
SELECT l.payment_id, l.user_id, y.amount, b.current_balance,
       CAST(CAST(y.payment_ts AS DATE) - CAST(l.ownership_ts AS DATE) AS INTEGER) AS days_after,
       coalesce(y.amount > b.current_balance AND CAST(y.payment_ts AS DATE) - CAST(l.ownership_ts AS DATE) > 30, false)
           AS balance_capped,
       CASE WHEN y.amount > b.current_balance AND CAST(y.payment_ts AS DATE) - CAST(l.ownership_ts AS DATE) > 30
            THEN b.current_balance ELSE y.amount END AS commissionable_amount
FROM ownership_ledger l
JOIN payments y ON y.payment_id = l.payment_id
JOIN matter_balances b ON b.matter_id = y.matter_id
