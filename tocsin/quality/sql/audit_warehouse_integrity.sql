-- The violations of every key, foreign key and length limit.
WITH keys AS (
    SELECT 'fact_events' AS table_name, 'event_id' AS column_name, list(event_id) AS ids
    FROM fact_events
    UNION ALL SELECT 'dim_date', 'date_id', list(date_id) FROM dim_date
    UNION ALL SELECT 'dim_location', 'location_id', list(location_id) FROM dim_location
    UNION ALL SELECT 'dim_attack_type', 'attacktype_id', list(attacktype_id) FROM dim_attack_type
    UNION ALL SELECT 'dim_target_type', 'targettype_id', list(targettype_id) FROM dim_target_type
    UNION ALL SELECT 'dim_group', 'group_id', list(group_id) FROM dim_group
), group_ids AS (
    SELECT group_id FROM dim_group
), orphans AS (
    SELECT count(date_id) FILTER (NOT has_date) AS date_id,
           count(location_id) FILTER (NOT has_location) AS location_id,
           count(attacktype_id) FILTER (NOT has_attack_type) AS attacktype_id,
           count(targettype_id) FILTER (NOT has_target_type) AS targettype_id,
           count(primary_group_id) FILTER (NOT has_group) AS primary_group_id,
           count(secondary_group_id) FILTER (secondary_group_id NOT IN (FROM group_ids))
               AS secondary_group_id,
           count(tertiary_group_id) FILTER (tertiary_group_id NOT IN (FROM group_ids))
               AS tertiary_group_id
    FROM {{wide_facts}}
)
SELECT table_name, column_name, 'null_key' AS rule,
       coalesce(len(ids) - list_count(ids), 0) AS violations
FROM keys
UNION ALL
SELECT table_name, column_name, 'repeated_key',
       coalesce(list_count(ids) - len(list_distinct(ids)), 0)
FROM keys
UNION ALL
SELECT 'fact_events', name, 'orphan', value FROM (UNPIVOT orphans ON COLUMNS(*))
UNION ALL
SELECT 'dim_location', 'region_txt', 'too_long', count(*)
FROM dim_location WHERE length(region_txt) > 100
UNION ALL
SELECT 'dim_location', 'country_txt', 'too_long', count(*)
FROM dim_location WHERE length(country_txt) > 100
UNION ALL
SELECT 'dim_location', 'city', 'too_long', count(*) FROM dim_location WHERE length(city) > 255
UNION ALL
SELECT 'dim_attack_type', 'attacktype_name', 'too_long', count(*)
FROM dim_attack_type WHERE length(attacktype_name) > 255
UNION ALL
SELECT 'dim_target_type', 'targettype_name', 'too_long', count(*)
FROM dim_target_type WHERE length(targettype_name) > 255
UNION ALL
SELECT 'dim_group', 'group_name', 'too_long', count(*) FROM dim_group WHERE length(group_name) > 255
