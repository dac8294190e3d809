-- A gapless monthly series per country, each month scored against the twelve before it.
WITH counts AS (
    SELECT country_txt, iyear * 12 + imonth - 1 AS month_no, count(*) AS n_events
    FROM fact_events JOIN dim_date USING (date_id) JOIN dim_location USING (location_id)
    WHERE iyear BETWEEN 1 AND 9999 AND imonth BETWEEN 1 AND 12
    GROUP BY ALL
), calendar AS (
    SELECT country_txt, unnest(generate_series(min(month_no), max(month_no))) AS month_no, 0
    FROM counts
    GROUP BY country_txt
), series AS (
    SELECT country_txt, month_no, sum(n_events)::BIGINT AS n_events
    FROM (FROM counts UNION ALL FROM calendar)
    GROUP BY ALL
), scored AS (
    SELECT *, if(count(*) OVER history = 12, avg(n_events) OVER history, NULL) AS baseline,
           stddev_pop(n_events) OVER history AS deviation
    FROM series
    WINDOW history AS (
        PARTITION BY country_txt ORDER BY month_no ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT country_txt, (month_no // 12)::INT AS iyear, (month_no % 12 + 1)::INT AS imonth, n_events,
       baseline, if(deviation > 1e-9, (n_events - baseline) / deviation, NULL) AS z_score
FROM scored
