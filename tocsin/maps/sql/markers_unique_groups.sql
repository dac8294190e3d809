-- Pins for the pairs of region and attack type with the most groups.
WITH requests AS (
    SELECT *, 'regions_with_most_unique_groups' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
