-- Target types that several named groups hit in one country and year.
SELECT country_txt, iyear, targettype_name, count(DISTINCT group_name) AS n_groups,
       list(DISTINCT group_name ORDER BY group_name) AS group_names, count(*) AS n_events
FROM {{wide_facts}}
WHERE group_name <> 'Unknown'
  AND country_txt IS NOT NULL AND iyear IS NOT NULL AND targettype_name IS NOT NULL
GROUP BY ALL
HAVING n_groups >= 2
