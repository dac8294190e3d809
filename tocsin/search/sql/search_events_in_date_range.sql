-- The events in a calendar range that match a phrase with a wildcard.
SELECT hit.*
FROM {{searchable_events}} e, (SELECT '%CAFÉ t_rrace%' AS phrase)
WHERE (description ILIKE phrase OR city ILIKE phrase OR country_txt ILIKE phrase)
  AND e.event_date BETWEEN DATE '2004-11-15' AND DATE '2019-02-10'
