-- The groups involved in each event.
SELECT event_id,
       list_sort(list_distinct(flatten(list([group_name, secondary_group, tertiary_group]))))
           AS groups_involved
FROM {{wide_facts}}
WHERE event_id IS NOT NULL
GROUP BY event_id
