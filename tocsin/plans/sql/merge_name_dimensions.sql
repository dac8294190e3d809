-- The group and attack type dimensions after both incremental feeds.
WITH arrivals AS {{incremental_arrivals}}
SELECT 'group' AS dimension, group_id AS member_id, group_name AS member_name, is_new
FROM {{merged_groups}}
UNION ALL
SELECT 'attack_type', * FROM {{merged_attack_types}}
