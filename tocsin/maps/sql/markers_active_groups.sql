-- A pin per region at its most active group.
WITH requests AS (
    SELECT *, 'most_active_groups_by_region' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
