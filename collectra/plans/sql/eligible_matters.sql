SELECT DISTINCT matter_id
FROM matter_arrangements
WHERE is_active OR end_ts >= TIMESTAMP '2025-06-17 00:00:00'
