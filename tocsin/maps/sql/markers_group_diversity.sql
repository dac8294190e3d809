-- Pins for the countries with the most groups.
WITH requests AS (
    SELECT *, 'regions_with_high_group_diversity' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
