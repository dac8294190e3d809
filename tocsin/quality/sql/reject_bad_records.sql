-- The records of all feeds that a load would quarantine.
SELECT 'news' AS feed, fetch_id AS position, article_pos, status AS reason
FROM {{conform_articles}}
WHERE status IN ('bad_uri', 'bad_date')
UNION ALL
SELECT 'main', src_order, NULL, 'bad_coordinates'
FROM incidents_raw ANTI JOIN {{clean_incidents}} USING (src_order)
UNION ALL
SELECT 'secondary', src_order, NULL, reason FROM {{quarantine_secondary_rejects}}
