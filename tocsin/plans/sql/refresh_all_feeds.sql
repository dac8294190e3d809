-- Every fact of a warehouse built from the three feeds in turn.
WITH clean AS {{clean_incidents}},
secondary AS (
    SELECT 'secondary' AS feed,
           (SELECT coalesce(max(eventid), 0) FROM clean)
               + row_number() OVER (ORDER BY src_order) AS event_id,
           * EXCLUDE (description)
    FROM {{conform_secondary}}
), news AS (
    SELECT 'news' AS feed, event_id, arrival AS src_order, year(day)::INT AS iyear,
           month(day)::INT AS imonth, day(day)::INT AS iday, 'Unknown' AS region_txt,
           'Unknown' AS country_txt, city, 'General' AS attacktype_name, 'Unknown' AS group_name,
           0 AS nkill, 0 AS nwound
    FROM {{first_articles}}
    ANTI JOIN secondary USING (event_id)
    ANTI JOIN clean ON eventid = event_id
), sightings AS (
    SELECT 1 AS turn, src_order, region_txt, country_txt, city, latitude, longitude FROM clean
    UNION ALL
    SELECT 2, src_order, region_txt, country_txt, city, NULL, NULL FROM secondary
    UNION ALL
    SELECT 3, src_order, region_txt, country_txt, city, lat, lng
    FROM news LEFT JOIN {{best_candidates}} ON place_name = city
), places AS (
    SELECT DISTINCT ON (region_txt, country_txt, city) * EXCLUDE (turn, src_order)
    FROM sightings
    ORDER BY turn, src_order
)
SELECT DISTINCT ON (c.eventid, c.iyear, c.imonth, c.iday, c.region_txt, c.country_txt, c.city,
                    c.latitude, c.longitude, c.attacktype1_txt, c.targtype1_txt,
                    c.gname, c.gname2, c.gname3, c.nkill, c.nwound)
       'main' AS feed, eventid AS event_id, iyear, imonth, iday, region_txt, country_txt, city,
       latitude, longitude, attacktype1_txt AS attacktype_name, targtype1_txt AS targettype_name,
       nullif(gname, 'None') AS group_name, nkill, nwound
FROM clean c
UNION ALL
SELECT feed, event_id, iyear, imonth, iday, region_txt, country_txt, city, latitude, longitude,
       attacktype_name, NULL, group_name, nkill, nwound
FROM (FROM secondary UNION ALL BY NAME FROM news)
JOIN places USING (region_txt, country_txt, city)
