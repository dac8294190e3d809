-- The date dimension extended by the enclosing query's `arrivals`.
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY min(arrival)),
       iyear, imonth, iday, true
FROM arrivals ANTI JOIN dim_date USING (iyear, imonth, iday)
GROUP BY iyear, imonth, iday
