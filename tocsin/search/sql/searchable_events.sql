-- Each fact with a date and a location, beside its `hit` as a search returns it.
SELECT *,
       struct_pack(
           event_id,
           event_date := concat_ws('-', coalesce(iyear::VARCHAR, 'None'),
                                   coalesce(imonth::VARCHAR, 'None'),
                                   coalesce(iday::VARCHAR, 'None')),
           city, country := country_txt, latitude, longitude,
           attack_type := if(has_attack_type, attacktype_name, 'Unknown'),
           group_name := if(has_group, group_name, 'Unknown'),
           fatalities := nkill, injuries := nwound, description
       ) AS hit
FROM {{wide_facts}}
WHERE has_date AND has_location
