-- The second-feed records that can be loaded.
SELECT src_order, year(day)::INT AS iyear, month(day)::INT AS imonth, day(day)::INT AS iday,
       'Unknown' AS region_txt,
       if(country NOT IN {{missing_markers}}, country, 'Unknown') AS country_txt,
       if(city NOT IN {{missing_markers}}, city, 'Unknown') AS city,
       if(weapon NOT IN {{missing_markers}}, weapon, 'Unknown') AS attacktype_name,
       if(perpetrator NOT IN {{missing_markers}}, perpetrator, 'Unknown') AS group_name,
       nkill, nwound,
       if(description NOT IN {{missing_markers}}, description, NULL) AS description
FROM {{validated_secondary}}
WHERE day IS NOT NULL AND nkill IS NOT NULL AND nwound IS NOT NULL
