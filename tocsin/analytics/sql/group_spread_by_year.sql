-- The countries that each named group enters, returns to and leaves, year by year.
WITH visits AS (
    SELECT unnest(list_distinct([group_name, secondary_group, tertiary_group])) AS member,
           iyear, country_txt
    FROM {{wide_facts}}
    WHERE iyear IS NOT NULL AND country_txt <> 'Unknown'
),
years AS (
    SELECT member AS group_name, iyear, count(*) AS n_events,
           list_sort(list(DISTINCT country_txt)) AS countries
    FROM visits WHERE member <> 'Unknown' GROUP BY ALL
),
compared AS (
    SELECT *, lag(iyear) OVER history AS previous_year,
           coalesce(lag(countries) OVER history, []) AS previous,
           coalesce(flatten(list(countries)
                    OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM years WINDOW history AS (PARTITION BY group_name ORDER BY iyear)
)
SELECT group_name, iyear, n_events, len(countries) AS n_countries, previous_year,
       [c FOR c IN countries IF NOT list_contains(earlier, c)] AS entered,
       [c FOR c IN countries
        IF list_contains(earlier, c) AND NOT list_contains(previous, c)] AS returned,
       [c FOR c IN previous IF NOT list_contains(countries, c)] AS departed
FROM compared
