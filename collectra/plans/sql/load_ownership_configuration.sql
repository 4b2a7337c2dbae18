SELECT r.rule_id, r.rule_name, r.category_id, c.category_name, c.priority, c.is_debit_order, c.immediate_credit,
       r.min_amount, r.max_amount, r.is_settlement, r.rule_score, r.start_ts, r.end_ts, r.is_active,
       (SELECT count(*) FROM method_mappings m WHERE m.category_id = r.category_id) AS mapped_methods
FROM ownership_rules r LEFT JOIN method_categories c ON c.category_id = r.category_id
