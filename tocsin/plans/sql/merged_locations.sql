-- The location dimension extended by the enclosing query's `arrivals`.
SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
           + row_number() OVER (ORDER BY min(arrival)),
       region_txt, country_txt, city,
       first(latitude ORDER BY arrival), first(longitude ORDER BY arrival), true
FROM arrivals ANTI JOIN dim_location USING (region_txt, country_txt, city)
GROUP BY region_txt, country_txt, city
