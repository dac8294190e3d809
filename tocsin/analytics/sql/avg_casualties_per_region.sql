-- Countries by the mean severity of an event.
SELECT country_txt, avg(2 * nkill::BIGINT + nwound) AS avg_severity,
       avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM fact_events JOIN dim_location USING (location_id)
GROUP BY ALL
ORDER BY avg_severity DESC NULLS LAST, country_txt NULLS LAST
