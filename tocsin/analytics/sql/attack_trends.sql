-- Events per year and month.
SELECT iyear AS year, imonth AS month, count(event_id) AS num_events
FROM fact_events JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY year NULLS LAST, month NULLS LAST
