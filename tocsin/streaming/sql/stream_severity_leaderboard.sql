-- The five groups with the highest total severity in each region.
WITH harm AS (
    SELECT region_txt, group_name, count(*) AS n_events,
           sum(2 * coalesce(nkill, 0)::BIGINT + coalesce(nwound, 0))::BIGINT AS severity
    FROM {{wide_facts}}
    WHERE has_location AND has_group
    GROUP BY ALL
)
SELECT region_txt,
       row_number() OVER (
           PARTITION BY region_txt ORDER BY severity DESC, group_name NULLS LAST)::INT AS rank,
       group_name, n_events, severity
FROM harm
QUALIFY rank <= 5
