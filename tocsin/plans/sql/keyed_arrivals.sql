-- The enclosing query's `arrivals` as facts, with the lowest matching id in each merged dimension.
SELECT arrival, event_id, min(date_id) AS date_id, min(location_id) AS location_id,
       min(attacktype_id) AS attacktype_id, NULL::BIGINT AS targettype_id,
       min(group_id) AS primary_group_id, NULL::BIGINT AS secondary_group_id,
       NULL::BIGINT AS tertiary_group_id, nkill, nwound, description
FROM arrivals
JOIN {{merged_dates}} USING (iyear, imonth, iday)
JOIN {{merged_locations}} USING (region_txt, country_txt, city)
JOIN {{merged_attack_types}} USING (attacktype_name)
JOIN {{merged_groups}} USING (group_name)
GROUP BY arrival, event_id, nkill, nwound, description
