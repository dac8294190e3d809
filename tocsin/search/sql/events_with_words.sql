-- For each saved event search, the events that hold all its words.
WITH asked AS (
    SELECT request_id, list_distinct(regexp_extract_all(lower(keywords), '[\p{L}\p{Nd}]+')) AS terms
    FROM search_requests
    WHERE endpoint IN ('keywords', 'historic', 'combined')
)
SELECT request_id, event_id, sum(n_occurrences)::BIGINT AS n_occurrences
FROM asked JOIN {{keyword_postings}} ON list_contains(terms, term)
GROUP BY request_id, event_id, terms
HAVING count(*) = len(terms)
