-- Every fact after a release of the main feed is merged in.
WITH latest AS (
    SELECT * FROM {{clean_incidents}}
    WHERE eventid IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY eventid)
)
SELECT eventid AS event_id,
       if(eventid IN (SELECT event_id FROM fact_events), 'replaced', 'inserted') AS action,
       iyear, imonth, iday, region_txt, country_txt, city, latitude, longitude,
       attacktype1_txt AS attacktype_name, targtype1_txt AS targettype_name,
       nullif(gname, 'None') AS group_name, nkill, nwound
FROM latest
UNION ALL
SELECT event_id, 'kept', iyear, imonth, iday, region_txt, country_txt, city, latitude, longitude,
       attacktype_name, targettype_name, group_name, nkill, nwound
FROM {{wide_facts}} ANTI JOIN latest ON eventid = event_id
