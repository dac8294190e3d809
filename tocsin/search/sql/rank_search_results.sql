-- The hundred descriptions with the best BM25 score for four words.
WITH documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document, event_id,
           regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+') AS terms, len(terms) AS length
    FROM fact_events
    WHERE length > 0
), found AS (
    SELECT document, event_id, length, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM documents, unnest(terms) t(term)
    WHERE term IN ('fire', 'night', 'market', 'café')
    GROUP BY document, event_id, length, term
), scores AS (
    SELECT event_id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM found, (SELECT count(*) AS total, avg(length) AS mean_length FROM documents)
    GROUP BY document, event_id
)
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, event_id NULLS LAST)::INT AS rank, *
FROM scores
QUALIFY rank <= 100
