-- A new layout changes no row.
SELECT f.*, region_txt FROM fact_events f LEFT JOIN dim_location USING (location_id)
