-- The first matching arrival of each article for each saved news search.
SELECT request_id, event_id, fetch_id, title, day AS article_date
FROM search_requests, {{validated_articles}}
WHERE endpoint = 'news' AND keywords <> '' AND status = 'accepted'
  AND (title ILIKE '%' || keywords || '%' OR body ILIKE '%' || keywords || '%')
QUALIFY arrival = min(arrival) OVER (PARTITION BY request_id, event_id)
