-- The centre of each combination of region, target type and group.
SELECT region_txt, targettype_name, group_name, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM {{wide_facts}}
WHERE has_location AND has_target_type AND has_group
GROUP BY ALL
