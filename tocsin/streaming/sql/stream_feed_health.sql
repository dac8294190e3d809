-- Pages and articles by status per UTC hour.
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(DISTINCT fetch_id) AS n_pages,
       count(DISTINCT fetch_id) FILTER (page_no = 1) AS n_restarts,
       count(*) FILTER (status IS NULL) AS n_empty_pages,
       count(*) FILTER (status = 'accepted') AS n_accepted,
       count(*) FILTER (status = 'bad_uri') AS n_bad_uri,
       count(*) FILTER (status = 'no_date') AS n_no_date,
       count(*) FILTER (status = 'bad_date') AS n_bad_date
FROM news_pages LEFT JOIN {{validated_articles}} USING (fetch_id)
GROUP BY ALL
