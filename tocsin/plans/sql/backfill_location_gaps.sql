-- Locations with unknown regions and absent coordinates filled in.
WITH usual AS (
    SELECT country_txt, region_txt
    FROM dim_location
    WHERE country_txt <> 'Unknown' AND region_txt <> 'Unknown'
    GROUP BY country_txt, region_txt
    QUALIFY row_number() OVER (PARTITION BY country_txt ORDER BY count(*) DESC, region_txt) = 1
)
SELECT location_id, coalesce(u.region_txt, l.region_txt) AS region_txt,
       coalesce(lat, latitude) AS latitude, coalesce(lng, longitude) AS longitude,
       u.region_txt IS NOT NULL AS region_filled, lat IS NOT NULL AS coordinates_filled
FROM dim_location l
LEFT JOIN usual u ON u.country_txt = l.country_txt AND coalesce(l.region_txt, 'Unknown') = 'Unknown'
LEFT JOIN {{best_candidates}}
       ON place_name = city AND city <> 'Unknown' AND (latitude IS NULL OR longitude IS NULL)
