-- How often each word occurs in each event's description, city and country.
WITH terms AS (
    SELECT event_id,
           unnest(regexp_extract_all(
               lower(concat_ws(' ', description, city, country_txt)), '[\p{L}\p{Nd}]+')) AS term
    FROM fact_events LEFT JOIN dim_location USING (location_id)
    WHERE event_id IS NOT NULL
)
SELECT term, event_id, count(*) AS n_occurrences FROM terms GROUP BY ALL
