-- Each article's stored incidents of the last three days in the cities that its title names.
WITH articles AS (
    SELECT event_id AS article_id, day, unnest(range(4))::INT AS lag_days,
           array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'), ' ') AS words
    FROM {{first_articles}}
), facts AS (
    SELECT event_id, event_date,
           array_to_string(regexp_extract_all(lower(city), '[\p{L}\p{Nd}]+'), ' ') AS place
    FROM {{wide_facts}}
    WHERE event_id IS NOT NULL AND city <> 'Unknown' AND country_txt <> 'Unknown'
)
SELECT article_id, count(*) AS n_linked, first(event_id ORDER BY lag_days, event_id) AS event_id,
       min(lag_days) AS lag_days
FROM articles JOIN facts ON event_date = day - lag_days
WHERE place <> '' AND contains(' ' || words || ' ', ' ' || place || ' ')
GROUP BY article_id
