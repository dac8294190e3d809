-- Attack types by severity.
SELECT attacktype_name AS attacktype, (2 * sum(nkill) + sum(nwound))::BIGINT AS severity_score
FROM fact_events JOIN dim_attack_type USING (attacktype_id)
GROUP BY ALL
ORDER BY severity_score DESC NULLS LAST, attacktype NULLS LAST
