-- Each named group's waves of activity, split by rests of more than 30 days.
WITH days AS (
    SELECT group_name, event_date, count(*) AS n_events, coalesce(sum(nkill), 0) AS nkill,
           event_date - lag(event_date) OVER (PARTITION BY group_name ORDER BY event_date) AS rest
    FROM {{wide_facts}}
    WHERE event_date IS NOT NULL AND group_name <> 'Unknown'
    GROUP BY group_name, event_date
), numbered AS (
    SELECT *, count(*) FILTER (rest > 30) OVER (PARTITION BY group_name ORDER BY event_date) AS wave
    FROM days
)
SELECT group_name, min(event_date) AS first_day, max(event_date) AS last_day,
       sum(n_events)::BIGINT AS n_events, count(*) AS n_days, max(n_events) AS busiest_day_events,
       sum(nkill)::BIGINT AS nkill
FROM numbered
GROUP BY group_name, wave
