-- The five groups with the most events in each region.
SELECT region_txt,
       row_number() OVER (PARTITION BY region_txt
                          ORDER BY count(event_id) DESC, group_name NULLS LAST)::INT AS rank,
       group_name, count(event_id) AS event_count,
       avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM {{wide_facts}}
WHERE has_location AND has_group
GROUP BY region_txt, group_name
QUALIFY rank <= 5
