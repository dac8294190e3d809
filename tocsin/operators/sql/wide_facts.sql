-- Every fact with its dimension values, and whether each dimension has a row for it.
SELECT f.*, iyear, imonth, iday,
       CASE WHEN iyear BETWEEN 1 AND 9999
            THEN try(make_date(iyear, imonth, iday)) END AS event_date,
       region_txt, country_txt, city, latitude, longitude, attacktype_name, targettype_name,
       g1.group_name, g2.group_name AS secondary_group, g3.group_name AS tertiary_group,
       d.date_id IS NOT NULL AS has_date,
       l.location_id IS NOT NULL AS has_location,
       a.attacktype_id IS NOT NULL AS has_attack_type,
       t.targettype_id IS NOT NULL AS has_target_type,
       g1.group_id IS NOT NULL AS has_group,
       latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS on_globe,
       on_globe AND NOT (latitude = 0 AND longitude = 0) AS is_located
FROM fact_events f
LEFT JOIN dim_date d ON d.date_id = f.date_id
LEFT JOIN dim_location l ON l.location_id = f.location_id
LEFT JOIN dim_attack_type a ON a.attacktype_id = f.attacktype_id
LEFT JOIN dim_target_type t ON t.targettype_id = f.targettype_id
LEFT JOIN dim_group g1 ON g1.group_id = f.primary_group_id
LEFT JOIN dim_group g2 ON g2.group_id = f.secondary_group_id
LEFT JOIN dim_group g3 ON g3.group_id = f.tertiary_group_id
