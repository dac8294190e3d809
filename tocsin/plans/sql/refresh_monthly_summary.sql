-- The monthly summary made afresh from the facts and the second feed.
WITH counted AS (
    SELECT iyear, imonth, country_txt, nkill, nwound, false AS added
    FROM {{wide_facts}}
    WHERE has_date AND has_location
    UNION ALL
    SELECT iyear, imonth, country_txt, nkill, nwound, true FROM {{conform_secondary}}
)
SELECT iyear, imonth, country_txt, count(*) AS n_events, count(*) FILTER (added) AS n_added,
       coalesce(sum(nkill), 0)::BIGINT AS nkill, coalesce(sum(nwound), 0)::BIGINT AS nwound
FROM counted
GROUP BY ALL
