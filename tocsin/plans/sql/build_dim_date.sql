-- The main feed's dates, numbered by first appearance.
SELECT row_number() OVER (ORDER BY min(src_order)) AS date_id, iyear, imonth, iday
FROM {{clean_incidents}}
GROUP BY iyear, imonth, iday
