-- Every article with its id, its date, its place in the order of arrival and its status.
SELECT *,
       CASE WHEN regexp_full_match(uri, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(uri) AS BIGINT) END AS event_id,
       CASE WHEN regexp_full_match(article_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND article_date NOT LIKE '0000%'
            THEN try_cast(article_date AS DATE) END AS day,
       coalesce(outlet, 'Unknown') AS city,
       row_number() OVER (ORDER BY fetch_id, article_pos) AS arrival,
       CASE WHEN event_id IS NULL THEN 'bad_uri'
            WHEN coalesce(article_date, '') = '' THEN 'no_date'
            WHEN day IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS status
FROM {{scan_news_pages}}
