-- The main feed's places, numbered by first appearance.
SELECT row_number() OVER (ORDER BY min(src_order)) AS location_id,
       region_txt, country_txt, city, latitude, longitude
FROM {{clean_incidents}}
GROUP BY region_txt, country_txt, city, latitude, longitude
