-- Each region's mean yearly change and the centre of its earliest year.
WITH changes AS (
    SELECT region_txt, coalesce(avg(change_percent), 0) AS avg_change, min(iyear) AS first_year
    FROM {{year_over_year_change}}
    GROUP BY ALL
)
SELECT c.region_txt, avg_change, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM changes c
JOIN {{wide_facts}} f
  ON f.region_txt IS NOT DISTINCT FROM c.region_txt AND iyear = first_year AND has_location
GROUP BY ALL
