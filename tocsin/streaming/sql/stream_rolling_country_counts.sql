-- Second-feed records and deaths per country in every span of seven days.
SELECT country_txt, make_date(iyear, imonth, iday) + later::INT AS last_day, count(*) AS n_events,
       sum(nkill)::BIGINT AS nkill
FROM {{conform_secondary}}, range(7) days(later)
GROUP BY ALL
