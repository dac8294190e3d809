-- Each group's events per target type.
SELECT group_name, targettype_name AS target_type, count(event_id) AS count_events
FROM {{wide_facts}}
WHERE has_target_type AND has_group
GROUP BY ALL
