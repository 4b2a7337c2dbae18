-- include: _candidates batch
-- include: _trace
SELECT CASE WHEN payments_won > 0 THEN 'won' WHEN NOT arrangement_ok THEN 'no_arrangement'
            WHEN NOT payment_in_window THEN 'no_payment_in_window' WHEN NOT amount_ok THEN 'amount_short'
            WHEN NOT method_mapped THEN 'method_unmapped' WHEN NOT rule_found THEN 'no_rule'
            ELSE 'outranked' END AS outcome,
       count(*) AS promises
FROM trace GROUP BY 1
