-- Each named group's facts per named target type.
SELECT group_name, targettype_name, count(*) AS n
FROM {{wide_facts}}
WHERE group_name <> 'Unknown' AND targettype_name IS NOT NULL
GROUP BY ALL
