-- Shared prelude (not a query): follows _merge; owned payments with owner and commissionable amount.
, owned AS (
    SELECT y.payment_id, y.matter_id, y.client_id, y.payment_ts, y.amount, y.loaded_ts, m.user_id AS owner_user_id,
           m.payment_method AS ledger_method,
           CASE WHEN y.amount > b.current_balance
                     AND CAST(y.payment_ts AS DATE) - CAST(m.ownership_ts AS DATE) > 30
                THEN b.current_balance ELSE y.amount END AS commissionable_amount
    FROM payments y
    JOIN merged m ON m.payment_id = y.payment_id
    JOIN matter_balances b ON b.matter_id = y.matter_id
)
