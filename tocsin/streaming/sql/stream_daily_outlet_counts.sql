-- Arrivals, distinct articles and late arrivals per day and outlet.
SELECT day AS article_date, city AS outlet, count(*) AS n_arrivals,
       count(DISTINCT event_id) AS n_articles,
       count(*) FILTER (make_timestamp(epoch_us(fetched_at))::DATE - day > 2) AS n_late
FROM {{validated_articles}} JOIN news_pages USING (fetch_id)
WHERE status = 'accepted'
GROUP BY day, city
