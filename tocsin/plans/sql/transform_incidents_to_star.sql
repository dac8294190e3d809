-- Staging changes no fact.
SELECT * FROM {{build_fact_events}}
