-- One profile per group over all three roles.
WITH roles AS (
    SELECT *, unnest(list_distinct([group_name, secondary_group, tertiary_group])) AS member
    FROM {{wide_facts}}
), counted AS (
    SELECT *, count(targettype_name) OVER (PARTITION BY member, targettype_name) AS on_target
    FROM roles
)
SELECT member AS group_name, count(*) AS n_events,
       count(*) FILTER (member = counted.group_name) AS n_primary,
       coalesce(sum(nkill), 0)::BIGINT AS nkill, coalesce(sum(nwound), 0)::BIGINT AS nwound,
       min(iyear) AS first_year, max(iyear) AS last_year,
       count(DISTINCT country_txt) AS n_countries,
       first(targettype_name ORDER BY on_target DESC, targettype_name) AS top_target
FROM counted
GROUP BY member
