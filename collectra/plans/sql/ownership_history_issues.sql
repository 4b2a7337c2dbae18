WITH h AS (
    SELECT h.*, coalesce(l.process_version, 0) AS v, l.user_id AS owner, l.rule_score
    FROM ownership_history h LEFT JOIN ownership_ledger l USING (payment_id)
)
SELECT l.payment_id, CAST(g.n AS INT) AS process_version, 'missing' AS issue
FROM ownership_ledger l, LATERAL (SELECT unnest(generate_series(1, l.process_version)) AS n) g
WHERE NOT EXISTS (SELECT 1 FROM ownership_history x WHERE x.payment_id = l.payment_id AND x.process_version = g.n)
UNION SELECT payment_id, process_version, 'unknown' FROM h WHERE process_version < 1 OR process_version > v
UNION SELECT payment_id, process_version, 'repeated' FROM ownership_history GROUP BY payment_id, process_version HAVING count(*) > 1
UNION SELECT payment_id, process_version, 'wrong_action' FROM h
WHERE action <> CASE WHEN process_version = 1 THEN 'INSERT' ELSE 'UPDATE' END
UNION SELECT payment_id, process_version, 'broken_chain' FROM h
WHERE EXISTS (SELECT 1 FROM ownership_history x WHERE x.payment_id = h.payment_id AND x.process_version = h.process_version - 1)
  AND NOT EXISTS (SELECT 1 FROM ownership_history x WHERE x.payment_id = h.payment_id AND x.process_version = h.process_version - 1
                  AND x.new_user_id = h.previous_user_id AND x.new_rule_score = h.previous_rule_score)
UNION SELECT payment_id, process_version, 'ledger_differs' FROM h WHERE process_version = v AND owner IS NOT NULL
GROUP BY payment_id, process_version HAVING NOT bool_or(new_user_id = owner AND new_rule_score = rule_score)
UNION SELECT payment_id, process_version, 'wrong_reason' FROM h
WHERE (action = 'INSERT') <> (reason = 'Initial ownership assignment')
   OR (reason = 'Higher priority payment method' AND NOT coalesce(new_rule_score > previous_rule_score, false))
   OR (reason = 'Ownership reassigned' AND coalesce(new_rule_score > previous_rule_score, false))
