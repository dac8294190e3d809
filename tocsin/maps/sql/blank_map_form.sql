-- A map form with no filter and no limit, lacking only its layer.
SELECT 0 AS request_id, '' AS region_filter, '' AS country_filter, '' AS city_filter, 0 AS top_n
