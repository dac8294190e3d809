-- The attack type dimension extended by the enclosing query's `arrivals`.
SELECT *, false AS is_new FROM dim_attack_type
UNION ALL
SELECT (SELECT coalesce(max(attacktype_id), 0) FROM dim_attack_type)
           + row_number() OVER (ORDER BY min(arrival)),
       attacktype_name, true
FROM arrivals ANTI JOIN dim_attack_type USING (attacktype_name)
GROUP BY attacktype_name
