-- The dirt in each needed column of the main feed.
WITH columns AS (
    SELECT unnest(['iyear', 'imonth', 'iday', 'latitude', 'longitude', 'nkill', 'nwound'])
               AS column_name, true AS is_numeric
    UNION ALL
    SELECT unnest(['region_txt', 'country_txt', 'city', 'attacktype1_txt', 'targtype1_txt',
                   'gname', 'gname2', 'gname3']), false
), cells AS (
    SELECT name AS column_name, value, regexp_matches(value, {{edge_space}}) AS is_padded,
           regexp_full_match(value, {{numeral}}) AS is_numeral
    FROM (UNPIVOT incidents_raw ON COLUMNS(* EXCLUDE (src_order, eventid)))
    WHERE value NOT IN {{missing_markers}}
)
SELECT column_name, (SELECT count(*) FROM incidents_raw) - count(value) AS n_missing,
       count(*) FILTER (is_padded) AS n_padded, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length,
       if(is_numeric, count(*) FILTER (NOT is_numeral), NULL) AS n_not_numeral
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_numeric
