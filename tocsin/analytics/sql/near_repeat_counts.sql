-- For each place and day, the events within 5 km during the fourteen days before.
WITH place_days AS (
    SELECT location_id, event_date, latitude, longitude, count(*) AS n_events
    FROM {{wide_facts}}
    WHERE event_date IS NOT NULL AND is_located
    GROUP BY ALL
), prior AS (
    SELECT a.location_id, a.event_date, sum(b.n_events) AS n_prior
    FROM (SELECT *, event_date - unnest(range(1, 15))::INT AS earlier FROM place_days) a
    JOIN place_days b ON b.event_date = earlier
    WHERE 2 * 6371 * asin(least(1, sqrt(
              pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 5
    GROUP BY ALL
)
SELECT location_id, event_date, n_events, coalesce(n_prior, 0)::BIGINT AS n_prior
FROM place_days LEFT JOIN prior USING (location_id, event_date)
