-- The first accepted arrival of each article id.
SELECT *
FROM {{validated_articles}}
WHERE status = 'accepted'
QUALIFY arrival = min(arrival) OVER (PARTITION BY event_id)
