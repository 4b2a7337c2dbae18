WITH dup AS (
    SELECT 'promise_feed' AS table_name, 'ptp_id' AS column_name, CAST(ptp_id AS VARCHAR) AS key_value, count(*) AS n
      FROM promise_feed WHERE ptp_id IS NOT NULL GROUP BY ptp_id
    UNION ALL SELECT 'payment_feed', 'payment_id', CAST(payment_id AS VARCHAR), count(*)
      FROM payment_feed WHERE payment_id IS NOT NULL GROUP BY payment_id
    UNION ALL SELECT 'matter_balances', 'matter_id', CAST(matter_id AS VARCHAR), count(*)
      FROM matter_balances WHERE matter_id IS NOT NULL GROUP BY matter_id
    UNION ALL SELECT 'method_categories', 'category_id', CAST(category_id AS VARCHAR), count(*)
      FROM method_categories WHERE category_id IS NOT NULL GROUP BY category_id
    UNION ALL SELECT 'method_mappings', 'payment_method', payment_method, count(*)
      FROM method_mappings WHERE payment_method IS NOT NULL GROUP BY payment_method
    UNION ALL SELECT 'ownership_rules', 'rule_id', CAST(rule_id AS VARCHAR), count(*)
      FROM ownership_rules WHERE rule_id IS NOT NULL GROUP BY rule_id
    UNION ALL SELECT 'ownership_ledger', 'payment_id', CAST(payment_id AS VARCHAR), count(*)
      FROM ownership_ledger WHERE payment_id IS NOT NULL GROUP BY payment_id
), nulls AS (
    SELECT 'promise_feed' AS t, 'ptp_id' AS c, count(*) FILTER (WHERE ptp_id IS NULL) AS n FROM promise_feed
    UNION ALL SELECT 'promise_feed', 'matter_id', count(*) FILTER (WHERE matter_id IS NULL) FROM promise_feed
    UNION ALL SELECT 'promise_feed', 'ptp_ts', count(*) FILTER (WHERE ptp_ts IS NULL) FROM promise_feed
    UNION ALL SELECT 'promise_feed', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM promise_feed
    UNION ALL SELECT 'payment_feed', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM payment_feed
    UNION ALL SELECT 'payment_feed', 'payment_ts', count(*) FILTER (WHERE payment_ts IS NULL) FROM payment_feed
    UNION ALL SELECT 'payment_feed', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM payment_feed
    UNION ALL SELECT 'matter_balances', 'matter_id', count(*) FILTER (WHERE matter_id IS NULL) FROM matter_balances
    UNION ALL SELECT 'method_categories', c, n FROM (
        SELECT 'category_id' AS c, count(*) FILTER (WHERE category_id IS NULL) AS n FROM method_categories
        UNION ALL SELECT 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM method_categories
        UNION ALL SELECT 'is_debit_order', count(*) FILTER (WHERE is_debit_order IS NULL) FROM method_categories
        UNION ALL SELECT 'priority', count(*) FILTER (WHERE priority IS NULL) FROM method_categories
        UNION ALL SELECT 'immediate_credit', count(*) FILTER (WHERE immediate_credit IS NULL) FROM method_categories)
    UNION ALL SELECT 'method_mappings', c, n FROM (
        SELECT 'payment_method' AS c, count(*) FILTER (WHERE payment_method IS NULL) AS n FROM method_mappings
        UNION ALL SELECT 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM method_mappings
        UNION ALL SELECT 'is_active', count(*) FILTER (WHERE is_active IS NULL) FROM method_mappings
        UNION ALL SELECT 'modified_ts', count(*) FILTER (WHERE modified_ts IS NULL) FROM method_mappings)
    UNION ALL SELECT 'ownership_rules', c, n FROM (
        SELECT 'rule_id' AS c, count(*) FILTER (WHERE rule_id IS NULL) AS n FROM ownership_rules
        UNION ALL SELECT 'rule_name', count(*) FILTER (WHERE rule_name IS NULL) FROM ownership_rules
        UNION ALL SELECT 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM ownership_rules
        UNION ALL SELECT 'is_settlement', count(*) FILTER (WHERE is_settlement IS NULL) FROM ownership_rules
        UNION ALL SELECT 'rule_score', count(*) FILTER (WHERE rule_score IS NULL) FROM ownership_rules
        UNION ALL SELECT 'start_ts', count(*) FILTER (WHERE start_ts IS NULL) FROM ownership_rules
        UNION ALL SELECT 'is_active', count(*) FILTER (WHERE is_active IS NULL) FROM ownership_rules)
    UNION ALL SELECT 'ownership_ledger', c, n FROM (
        SELECT 'payment_id' AS c, count(*) FILTER (WHERE payment_id IS NULL) AS n FROM ownership_ledger
        UNION ALL SELECT 'matter_id', count(*) FILTER (WHERE matter_id IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'ptp_id', count(*) FILTER (WHERE ptp_id IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'rule_id', count(*) FILTER (WHERE rule_id IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'ownership_ts', count(*) FILTER (WHERE ownership_ts IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'payment_amount', count(*) FILTER (WHERE payment_amount IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'is_settlement', count(*) FILTER (WHERE is_settlement IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'rule_score', count(*) FILTER (WHERE rule_score IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'process_version', count(*) FILTER (WHERE process_version IS NULL) FROM ownership_ledger
        UNION ALL SELECT 'is_active', count(*) FILTER (WHERE is_active IS NULL) FROM ownership_ledger)
)
SELECT table_name, 'duplicate_key' AS check_name, column_name, key_value, n AS row_count FROM dup WHERE n > 1
UNION ALL
SELECT t, 'null_required', c, NULL, n FROM nulls WHERE n > 0
