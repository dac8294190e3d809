-- Typed main-feed records with defaults, without those that lack valid coordinates.
WITH parsed AS (
    SELECT src_order, eventid,
           try_cast(regexp_extract(
               COLUMNS('^(iyear|imonth|iday|latitude|longitude|nkill|nwound)$'),
               {{numeral}}) AS DOUBLE),
           regexp_replace(
               list_filter([COLUMNS('^(.*_txt|city|gname.?)$')],
                           lambda cell: cell NOT IN {{missing_markers}})[1],
               {{edge_space}}, '', 'g')
    FROM incidents_raw
)
SELECT src_order, eventid,
       try_cast(trunc(iyear) AS INT) AS iyear,
       try_cast(trunc(imonth) AS INT) AS imonth,
       try_cast(trunc(iday) AS INT) AS iday,
       coalesce(region_txt, 'Unknown') AS region_txt,
       coalesce(country_txt, 'Unknown') AS country_txt,
       coalesce(city, 'Unknown') AS city,
       latitude, longitude,
       coalesce(attacktype1_txt, 'Unknown') AS attacktype1_txt,
       coalesce(targtype1_txt, 'Unknown') AS targtype1_txt,
       coalesce(gname, 'Unknown') AS gname,
       coalesce(gname2, 'None') AS gname2,
       coalesce(gname3, 'None') AS gname3,
       coalesce(try_cast(trunc(nkill) AS INT), 0) AS nkill,
       coalesce(try_cast(trunc(nwound) AS INT), 0) AS nwound
FROM parsed
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
