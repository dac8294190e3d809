-- For each geocoded place without a country, the nearest place within 50 km that has one.
WITH located AS (
    FROM dim_location
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
), strays AS (
    FROM located WHERE coalesce(country_txt, 'Unknown') = 'Unknown'
), distances AS (
    SELECT s.location_id, k.location_id AS nearest_location_id, k.country_txt,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(k.latitude - s.latitude) / 2), 2)
               + cos(radians(s.latitude)) * cos(radians(k.latitude))
                 * pow(sin(radians(k.longitude - s.longitude) / 2), 2)))) AS distance_km
    FROM strays s JOIN located k ON k.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE k.country_txt <> 'Unknown'
)
SELECT DISTINCT ON (s.location_id) s.location_id, nearest_location_id, d.country_txt, distance_km
FROM strays s LEFT JOIN distances d ON d.location_id = s.location_id AND distance_km <= 50
ORDER BY s.location_id, round(distance_km, 8), nearest_location_id
