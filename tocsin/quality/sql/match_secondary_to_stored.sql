-- Second-feed records with stored facts of the same place and deaths, at most a day apart.
WITH records AS (
    SELECT src_order, make_date(iyear, imonth, iday) AS day, nkill,
           lower(regexp_replace(COLUMNS('^(country_txt|city)$'), {{edge_space}}, '', 'g'))
    FROM {{conform_secondary}}
), facts AS (
    SELECT event_id, event_date, nkill,
           lower(regexp_replace(COLUMNS('^(country_txt|city)$'), {{edge_space}}, '', 'g'))
    FROM {{wide_facts}}
)
SELECT src_order, count(*) AS n_candidates,
       first(event_id ORDER BY abs(day - event_date), event_id) AS event_id,
       min(abs(day - event_date))::INT AS day_gap
FROM records JOIN facts USING (country_txt, city, nkill)
WHERE abs(day - event_date) <= 1 AND facts.event_id IS NOT NULL
  AND country_txt NOT IN ('', 'unknown') AND city NOT IN ('', 'unknown')
GROUP BY src_order
