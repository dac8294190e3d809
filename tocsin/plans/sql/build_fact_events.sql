-- The main feed's distinct facts.
WITH named AS {{build_dim_group}}
SELECT DISTINCT eventid AS event_id, date_id, location_id, attacktype_id, targettype_id,
       g1.group_id AS primary_group_id, g2.group_id AS secondary_group_id,
       g3.group_id AS tertiary_group_id, nkill, nwound
FROM {{clean_incidents}} c
JOIN {{build_dim_location}} USING (region_txt, country_txt, city, latitude, longitude)
JOIN {{build_dim_date}} d
  ON [d.iyear, d.imonth, d.iday] IS NOT DISTINCT FROM [c.iyear, c.imonth, c.iday]
JOIN {{build_dim_attack_type}} ON attacktype_name = attacktype1_txt
JOIN {{build_dim_target_type}} ON targettype_name = targtype1_txt
LEFT JOIN named g1 ON g1.group_name = gname
LEFT JOIN named g2 ON g2.group_name = gname2
LEFT JOIN named g3 ON g3.group_name = gname3
