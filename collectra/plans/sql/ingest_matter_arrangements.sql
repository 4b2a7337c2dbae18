SELECT DISTINCT * FROM matter_arrangements WHERE matter_id IS NOT NULL AND is_active IS NOT NULL
