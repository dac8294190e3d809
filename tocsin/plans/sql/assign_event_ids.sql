-- The ids that accepted second-feed records would get.
SELECT src_order,
       (SELECT coalesce(max(event_id), 0) FROM fact_events)
           + row_number() OVER (ORDER BY src_order) AS event_id
FROM {{conform_secondary}}
