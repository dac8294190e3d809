-- Every record of the three feeds as rejected, repeated or loadable.
WITH clean AS {{clean_incidents}},
feeds AS (
    SELECT 'main' AS feed, (SELECT count(*) FROM incidents_raw) AS n_read, count(*) AS n_accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_order) FROM clean)) AS n_loadable
    FROM clean
    UNION ALL
    SELECT 'secondary', (SELECT count(*) FROM secondary_raw), count(*), count(*)
    FROM {{conform_secondary}}
    UNION ALL
    SELECT 'news', count(*), count(event_id), count(DISTINCT event_id) FROM {{conform_articles}}
)
SELECT feed, n_read, n_read - n_accepted AS n_rejected, n_accepted - n_loadable AS n_repeated,
       n_loadable
FROM feeds
