-- The word index, summarized per term.
SELECT term, count(*) AS n_events, sum(n_occurrences)::BIGINT AS n_occurrences,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id
FROM {{keyword_postings}}
GROUP BY term
