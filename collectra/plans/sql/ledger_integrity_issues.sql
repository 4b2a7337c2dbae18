WITH payments AS (SELECT DISTINCT * FROM payment_feed),
     issues AS (
    SELECT l.payment_id, 'payment_missing' AS issue, l.user_id, l.rule_id FROM ownership_ledger l
     WHERE NOT EXISTS (SELECT 1 FROM payments y WHERE y.payment_id = l.payment_id)
    UNION ALL
    SELECT l.payment_id, 'amount_mismatch', l.user_id, l.rule_id FROM ownership_ledger l
      JOIN payments y ON y.payment_id = l.payment_id WHERE y.amount <> l.payment_amount
    UNION ALL
    SELECT l.payment_id, 'matter_mismatch', l.user_id, l.rule_id FROM ownership_ledger l
      JOIN payments y ON y.payment_id = l.payment_id WHERE y.matter_id IS DISTINCT FROM l.matter_id
    UNION ALL
    SELECT l.payment_id, 'rule_missing', l.user_id, l.rule_id FROM ownership_ledger l
     WHERE NOT EXISTS (SELECT 1 FROM ownership_rules r WHERE r.rule_id = l.rule_id)
    UNION ALL
    SELECT l.payment_id, 'score_mismatch', l.user_id, l.rule_id FROM ownership_ledger l
      JOIN ownership_rules r ON r.rule_id = l.rule_id WHERE r.rule_score <> l.rule_score
    UNION ALL
    SELECT l.payment_id, 'method_unmapped', l.user_id, l.rule_id FROM ownership_ledger l
     WHERE NOT EXISTS (SELECT 1 FROM method_mappings m
                       WHERE lower(rtrim(m.payment_method, ' ')) = lower(rtrim(l.payment_method, ' ')))
    UNION ALL
    SELECT l.payment_id, 'owned_before_payment', l.user_id, l.rule_id FROM ownership_ledger l
      JOIN payments y ON y.payment_id = l.payment_id WHERE l.ownership_ts < y.payment_ts
)
SELECT * FROM issues
