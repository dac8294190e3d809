-- Every fact with the first reason to set it aside, or 'kept'.
WITH faulted AS (
    SELECT struct_pack(event_id, date_id, location_id, attacktype_id, targettype_id,
                       primary_group_id, secondary_group_id, tertiary_group_id,
                       nkill, nwound, description) AS fact,
           CASE WHEN event_id IS NULL THEN 'null_key'
                WHEN date_id IS NOT NULL AND NOT has_date
                  OR location_id IS NOT NULL AND NOT has_location
                  OR attacktype_id IS NOT NULL AND NOT has_attack_type
                  OR targettype_id IS NOT NULL AND NOT has_target_type
                  OR NOT list_has_all((SELECT coalesce(list(group_id), []) FROM dim_group),
                                      [primary_group_id, secondary_group_id, tertiary_group_id])
                THEN 'orphan'
                WHEN greatest(length(region_txt), length(country_txt)) > 100
                  OR greatest(length(city), length(attacktype_name), length(targettype_name),
                              length(group_name), length(secondary_group),
                              length(tertiary_group)) > 255
                THEN 'too_long' END AS fault
    FROM {{wide_facts}}
)
SELECT fact.*,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT fact) OVER rivals > 1 THEN 'conflict'
            WHEN row_number() OVER rivals > 1 THEN 'repeat'
            ELSE 'kept' END AS status
FROM faulted WINDOW rivals AS (PARTITION BY fact.event_id, fault)
