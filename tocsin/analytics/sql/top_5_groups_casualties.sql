-- The five primary groups with the most casualties.
SELECT group_name, sum(nkill::BIGINT + nwound)::BIGINT AS total_casualties
FROM fact_events JOIN dim_group ON group_id = primary_group_id
GROUP BY ALL
ORDER BY total_casualties DESC NULLS LAST, group_name NULLS LAST
LIMIT 5
