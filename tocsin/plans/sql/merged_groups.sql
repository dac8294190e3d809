-- The group dimension extended by the enclosing query's `arrivals`.
SELECT *, false AS is_new FROM dim_group
UNION ALL
SELECT (SELECT coalesce(max(group_id), 0) FROM dim_group)
           + row_number() OVER (ORDER BY min(arrival)),
       group_name, true
FROM arrivals ANTI JOIN dim_group USING (group_name)
GROUP BY group_name
