-- Every event as a nested document.
SELECT event_id, event_date, struct_pack(city, country, latitude, longitude) AS location,
       attack_type, group_name, fatalities, injuries, description
FROM (SELECT hit.* FROM {{searchable_events}})
