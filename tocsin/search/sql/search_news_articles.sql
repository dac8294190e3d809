-- The articles that mention a curfew and then Kelmorath.
SELECT event_id, day AS article_date, city AS outlet, title, body
FROM {{first_articles}}
WHERE title ILIKE '%curfew%kelmorath%' OR body ILIKE '%curfew%kelmorath%'
