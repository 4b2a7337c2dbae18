-- include: _candidates batch
-- include: _merge always
SELECT payment_id, l_ptp AS ledger_ptp_id, w_ptp AS winner_ptp_id, l_method AS ledger_payment_method,
       w_method AS winner_payment_method, l_settle AS ledger_is_settlement, w_settle AS winner_is_settlement
FROM merged
WHERE action = 'UPDATE'
  AND (l_ptp <> w_ptp OR l_method IS DISTINCT FROM w_method OR l_settle IS DISTINCT FROM w_settle)
