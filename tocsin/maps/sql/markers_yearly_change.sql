-- A pin per region, coloured by its mean yearly change.
WITH requests AS (
    SELECT *, 'yearly_change_per_region' AS layer FROM {{blank_map_form}}
)
SELECT * EXCLUDE (request_id) FROM {{requested_markers}}
