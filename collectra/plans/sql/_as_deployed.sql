-- Shared prelude (not a query): follows _replay; payments loaded on the day they were paid, with the owner after that day's batch.
, states AS (
    SELECT payment_id, user_id, payment_method, ownership_ts, k, batch_date FROM fold WHERE present
    UNION ALL
    SELECT payment_id, user_id, payment_method, ownership_ts, 0, NULL FROM ownership_ledger
    WHERE payment_id NOT IN (SELECT payment_id FROM ev)
), owned AS (
    SELECT y.payment_id, y.matter_id, y.client_id, y.payment_ts, y.amount, y.loaded_ts, s.user_id AS owner_user_id,
           s.payment_method AS ledger_method,
           CASE WHEN y.amount > b.current_balance
                     AND CAST(y.payment_ts AS DATE) - CAST(s.ownership_ts AS DATE) > 30
                THEN b.current_balance ELSE y.amount END AS commissionable_amount
    FROM payments y
    JOIN states s ON s.payment_id = y.payment_id
     AND (s.batch_date IS NULL OR s.batch_date <= CAST(y.payment_ts AS DATE))
    JOIN matter_balances b ON b.matter_id = y.matter_id
    WHERE CAST(y.loaded_ts AS DATE) <= CAST(y.payment_ts AS DATE)
    QUALIFY row_number() OVER (PARTITION BY y.payment_id ORDER BY s.k DESC) = 1
)
