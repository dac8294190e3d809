-- Each region's yearly count against its previous observed year.
WITH years AS (
    SELECT region_txt, iyear, count(event_id) AS n_events,
           lag(iyear) OVER history AS previous_year,
           lag(count(event_id)) OVER history AS previous_events
    FROM fact_events JOIN dim_date USING (date_id) JOIN dim_location USING (location_id)
    WHERE iyear IS NOT NULL
    GROUP BY region_txt, iyear
    WINDOW history AS (PARTITION BY region_txt ORDER BY iyear)
)
SELECT *, 100 * (n_events - previous_events) / nullif(previous_events, 0) AS change_percent
FROM years
