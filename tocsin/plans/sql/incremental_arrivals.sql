-- The dimension values of accepted second-feed records and articles, in order of arrival.
SELECT [1, src_order] AS arrival, iyear, imonth, iday, region_txt, country_txt, city,
       NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, attacktype_name, group_name
FROM {{conform_secondary}}
UNION ALL
SELECT [2, arrival], year(day)::INT, month(day)::INT, day(day)::INT, 'Unknown', 'Unknown', city,
       lat, lng, 'General', 'Unknown'
FROM {{validated_articles}}
LEFT JOIN {{best_candidates}} ON place_name = city
WHERE status = 'accepted'
