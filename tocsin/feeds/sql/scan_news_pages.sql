-- The articles of all readable pages.
WITH pages AS (
    SELECT fetch_id, json_extract(try_cast(payload AS JSON), '$.articles.results[*]') AS results
    FROM news_pages
), articles AS (
    SELECT fetch_id, unnest(range(len(results)))::INT AS article_pos, unnest(results) AS article
    FROM pages
)
SELECT fetch_id, article_pos, article ->> 'uri' AS uri, article ->> 'date' AS article_date,
       article ->> 'title' AS title, article ->> 'body' AS body,
       article ->> '$.source.title' AS outlet
FROM articles
