-- The rows of each warehouse table.
SELECT 'fact_events' AS table_name, count(*) AS n_rows FROM fact_events
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_attack_type', count(*) FROM dim_attack_type
UNION ALL SELECT 'dim_target_type', count(*) FROM dim_target_type
UNION ALL SELECT 'dim_group', count(*) FROM dim_group
