-- The numbered event ids that every valid saved event search finds.
SELECT request_id, hit_no, event_id, total_hits FROM {{saved_search_hits}}
