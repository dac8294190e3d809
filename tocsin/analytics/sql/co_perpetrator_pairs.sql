-- The pairs of named groups that share facts.
WITH line_ups AS (
    SELECT nkill, iyear, list_distinct([group_name, secondary_group, tertiary_group]) AS names
    FROM {{wide_facts}}
)
SELECT group_a, group_b, count(*) AS n_events, coalesce(sum(nkill), 0)::BIGINT AS nkill,
       min(iyear) AS first_year, max(iyear) AS last_year
FROM line_ups, unnest(names) a(group_a), unnest(names) b(group_b)
WHERE group_a < group_b AND 'Unknown' NOT IN (group_a, group_b)
GROUP BY ALL
