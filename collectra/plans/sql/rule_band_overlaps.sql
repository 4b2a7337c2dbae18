SELECT a.rule_id AS rule_id_a, b.rule_id AS rule_id_b, a.category_id, a.is_settlement,
       CASE WHEN a.min_amount IS NULL THEN b.min_amount WHEN b.min_amount IS NULL THEN a.min_amount
            ELSE greatest(a.min_amount, b.min_amount) END AS overlap_min,
       CASE WHEN a.max_amount IS NULL THEN b.max_amount WHEN b.max_amount IS NULL THEN a.max_amount
            ELSE least(a.max_amount, b.max_amount) END AS overlap_max
FROM ownership_rules a JOIN ownership_rules b
  ON a.category_id = b.category_id AND a.is_settlement = b.is_settlement AND a.rule_id < b.rule_id
WHERE a.is_active AND b.is_active
  AND coalesce(a.min_amount, -1e18) <= coalesce(b.max_amount, 1e18)
  AND coalesce(b.min_amount, -1e18) <= coalesce(a.max_amount, 1e18)
