-- The events that mention a market, with year, month and day bounded separately.
SELECT hit.*
FROM {{searchable_events}}
WHERE (description ILIKE '%market%' OR city ILIKE '%market%' OR country_txt ILIKE '%market%')
  AND iyear BETWEEN 2005 AND 2020 AND imonth BETWEEN 3 AND 9 AND iday BETWEEN 1 AND 20
