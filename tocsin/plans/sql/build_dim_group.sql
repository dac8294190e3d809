-- The main feed's groups, numbered by highest role and first appearance in it.
WITH roles AS (
    SELECT src_order, unnest([1, 2, 3]) AS role, unnest([gname, gname2, gname3]) AS group_name
    FROM {{clean_incidents}}
)
SELECT row_number() OVER (ORDER BY min([role, src_order])) AS group_id, group_name
FROM roles
WHERE group_name <> 'None'
GROUP BY group_name
