-- Accepted articles as incidents, marking the first arrival of each id that is not stored yet.
SELECT arrival, event_id, year(day)::INT AS iyear, month(day)::INT AS imonth, day(day)::INT AS iday,
       'Unknown' AS region_txt, 'Unknown' AS country_txt, city, lat AS latitude, lng AS longitude,
       'General' AS attacktype_name, 'Unknown' AS group_name, 0 AS nkill, 0 AS nwound,
       NULL::VARCHAR AS description,
       arrival = min(arrival) OVER (PARTITION BY event_id)
           AND NOT EXISTS (FROM fact_events f WHERE f.event_id = a.event_id) AS is_unseen
FROM {{validated_articles}} a
LEFT JOIN {{best_candidates}} ON place_name = city
WHERE status = 'accepted'
