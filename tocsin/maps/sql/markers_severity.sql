-- A circle per country, sized by mean severity.
WITH requests AS (
    SELECT *, 'avg_casualties_per_region' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
