-- The facts whose ids the main feed names.
SELECT *, count(*) OVER (PARTITION BY event_id) AS n_rows
FROM fact_events
WHERE event_id IN (SELECT eventid FROM incidents_raw)
