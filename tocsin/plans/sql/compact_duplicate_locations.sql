-- The surviving row of each place, with the rows and facts that it now stands for.
WITH used AS (
    SELECT l.*, (SELECT count(*) FROM fact_events f WHERE f.location_id = l.location_id) AS n_facts
    FROM dim_location l
)
SELECT min(location_id) AS location_id, first(city ORDER BY location_id) AS city,
       count(*) AS n_merged, sum(n_facts)::BIGINT AS n_facts
FROM used
GROUP BY latitude, longitude,
         lower(regexp_replace(region_txt, {{edge_space}}, '', 'g')),
         lower(regexp_replace(country_txt, {{edge_space}}, '', 'g')),
         lower(regexp_replace(used.city, {{edge_space}}, '', 'g'))
