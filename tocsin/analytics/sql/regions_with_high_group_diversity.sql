-- The twenty pairs of region and country with the most groups.
SELECT region_txt, country_txt, count(DISTINCT primary_group_id) AS unique_group_count,
       list_sort(list_distinct(list(group_name))) AS group_names,
       avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM {{wide_facts}}
WHERE has_location AND has_group
GROUP BY region_txt, country_txt
ORDER BY unique_group_count DESC, region_txt NULLS LAST, country_txt NULLS LAST
LIMIT 20
