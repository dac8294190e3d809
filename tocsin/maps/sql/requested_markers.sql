-- The markers of each row of the enclosing query's `requests`, which are shaped like map forms.
WITH stored AS MATERIALIZED {{wide_facts}},
facts AS MATERIALIZED (
    SELECT request_id, layer, f.*
    FROM requests, stored f
    WHERE has_location
      AND (coalesce(region_filter, '') = '' OR region_txt ILIKE '%' || region_filter || '%')
      AND (coalesce(city_filter, '') = '' OR city ILIKE '%' || city_filter || '%'
           OR layer NOT IN ('groups_with_same_targets_in_region', 'regions_with_most_unique_groups',
                            'regions_with_high_group_diversity'))
      AND (coalesce(country_filter, '') = '' OR country_txt ILIKE '%' || country_filter || '%'
           OR layer <> 'regions_with_high_group_diversity')
), countries AS (
    SELECT request_id, country_txt, avg(2 * nkill::BIGINT + nwound) AS severity,
           avg(latitude) AS lat, avg(longitude) AS lon
    FROM facts
    WHERE layer = 'avg_casualties_per_region'
    GROUP BY ALL
    HAVING severity IS NOT NULL
), years AS (
    SELECT request_id, region_txt, iyear, count(event_id) AS n,
           lag(n) OVER (PARTITION BY request_id, region_txt ORDER BY iyear) AS previous,
           avg(latitude) AS lat, avg(longitude) AS lon
    FROM facts
    WHERE layer = 'yearly_change_per_region' AND iyear IS NOT NULL
    GROUP BY request_id, region_txt, iyear
), changes AS (
    SELECT request_id, region_txt,
           round(coalesce(avg(100 * (n - previous) / nullif(previous, 0)), 0), 9) + 0 AS change,
           first(lat ORDER BY iyear) AS lat, first(lon ORDER BY iyear) AS lon
    FROM years
    GROUP BY ALL
), active AS (
    SELECT request_id, region_txt, coalesce(group_name, 'None') AS name, count(event_id) AS n,
           avg(latitude) AS lat, avg(longitude) AS lon,
           row_number() OVER (PARTITION BY request_id, region_txt
                              ORDER BY count(event_id) DESC, group_name NULLS LAST) AS rank
    FROM facts
    WHERE layer = 'most_active_groups_by_region' AND has_group
    GROUP BY request_id, region_txt, group_name
    QUALIFY rank <= 5
), diverse AS (
    SELECT request_id, layer = 'regions_with_most_unique_groups' AS by_type, region_txt,
           if(by_type, attacktype_name, country_txt) AS second,
           count(DISTINCT primary_group_id) AS n,
           coalesce(string_agg(DISTINCT group_name, '<br>' ORDER BY group_name), '') AS names,
           avg(latitude) AS lat, avg(longitude) AS lon
    FROM facts
    WHERE has_group AND (layer = 'regions_with_high_group_diversity' OR by_type AND has_attack_type)
    GROUP BY ALL
), markers AS (
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY severity DESC, country_txt NULLS LAST) AS marker_no,
           lat, lon, 'circle' AS kind, 'red' AS color,
           greatest(5, least(20, severity / 10)) AS radius,
           printf('Region: %s, Avg Casualties: %.2f',
                  coalesce(country_txt, 'None'), round_even(severity::DECIMAL(30, 12), 2)) AS popup
    FROM countries
    UNION ALL
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY abs(change) DESC, region_txt NULLS LAST),
           lat, lon, 'pin', if(change > 0, 'green', 'blue'), NULL,
           printf('Region: %s<br>Avg change: %s%.2f%%', coalesce(region_txt, 'None'),
                  if(change < 0, '-', ''), round_even(abs(change)::DECIMAL(30, 12), 2))
    FROM changes
    UNION ALL
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY region_txt NULLS LAST),
           first(lat ORDER BY rank), first(lon ORDER BY rank), 'pin', 'red', NULL,
           printf('Region: %s<br>Top Group: %s (%d events)<br><b>Top 5 Groups:</b><br>%s',
                  coalesce(region_txt, 'None'), first(name ORDER BY rank), first(n ORDER BY rank),
                  string_agg(printf('%s: %d events', name, n), '<br>' ORDER BY rank))
    FROM active
    GROUP BY request_id, region_txt
    UNION ALL
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY region_txt NULLS LAST,
                              targettype_name NULLS LAST, group_name NULLS LAST),
           avg(latitude), avg(longitude), 'pin', 'blue', NULL,
           printf('Region: %s<br>Target: %s<br>Group: %s', coalesce(region_txt, 'None'),
                  coalesce(targettype_name, 'None'), coalesce(group_name, 'None'))
    FROM facts
    WHERE layer = 'groups_with_same_targets_in_region' AND has_target_type AND has_group
    GROUP BY request_id, region_txt, targettype_name, group_name
    UNION ALL
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY n DESC, region_txt NULLS LAST, second NULLS LAST),
           lat, lon, 'pin', if(by_type, 'purple', 'orange'), NULL,
           printf('Region: %s<br>%s: %s<br>Unique Groups: %d<br><b>Groups:</b><br>%s',
                  coalesce(region_txt, 'None'), if(by_type, 'Attack Type', 'Country'),
                  coalesce(second, 'None'), n, names)
    FROM diverse
)
SELECT request_id, layer, marker_no::INT AS marker_no, lat, lon, kind, color, radius, popup
FROM markers JOIN requests USING (request_id)
WHERE CASE WHEN layer = 'most_active_groups_by_region' THEN lat IS NOT NULL AND lon IS NOT NULL
           WHEN layer IN ('avg_casualties_per_region', 'yearly_change_per_region')
           THEN lat <> 0 AND lon <> 0 AND (coalesce(top_n, 0) = 0 OR marker_no <= top_n)
           ELSE lat <> 0 AND lon <> 0 AND marker_no <= 20 END
