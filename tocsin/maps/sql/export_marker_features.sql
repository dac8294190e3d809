-- The markers of all six layers as GeoJSON features.
WITH requests AS (
    SELECT * REPLACE (unnest(range(6)) AS request_id),
           unnest(['avg_casualties_per_region', 'yearly_change_per_region',
                   'most_active_groups_by_region', 'groups_with_same_targets_in_region',
                   'regions_with_most_unique_groups', 'regions_with_high_group_diversity']) AS layer
    FROM {{blank_map_form}}
)
SELECT 'Feature' AS type, {'type': 'Point', 'coordinates': [lon, lat]} AS geometry,
       struct_pack(layer, marker_no, kind, color, radius, popup) AS properties
FROM {{requested_markers}}
