-- One wide row per fact.
SELECT event_id, iyear, imonth, iday, event_date, region_txt, country_txt, city, latitude,
       longitude, attacktype_name, targettype_name, group_name AS primary_group, secondary_group,
       tertiary_group, nkill, nwound
FROM {{wide_facts}}
