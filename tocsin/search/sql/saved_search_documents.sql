-- The hits of every valid saved event search as nested documents.
SELECT request_id, hit_no, event_id, event_date,
       struct_pack(city, country, latitude, longitude) AS location,
       attack_type, group_name, fatalities, injuries, description
FROM {{saved_search_hits}}
