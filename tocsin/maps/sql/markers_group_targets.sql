-- Pins for the first twenty combinations of region, target type and group.
WITH requests AS (
    SELECT *, 'groups_with_same_targets_in_region' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
