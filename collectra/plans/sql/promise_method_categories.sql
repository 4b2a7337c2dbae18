WITH promises AS (SELECT DISTINCT ptp_id, payment_method FROM promise_feed)
SELECT p.ptp_id, p.payment_method, m.payment_method AS mapped_method, c.category_id, c.category_name,
       c.priority, c.is_debit_order, c.immediate_credit
FROM promises p
JOIN method_mappings m ON lower(rtrim(m.payment_method, ' ')) = lower(rtrim(p.payment_method, ' '))
JOIN method_categories c ON c.category_id = m.category_id
