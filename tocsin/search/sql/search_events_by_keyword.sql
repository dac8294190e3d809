-- The events that mention a bridge.
SELECT hit.*
FROM {{searchable_events}}
WHERE description ILIKE '%BRIDGE%' OR city ILIKE '%BRIDGE%' OR country_txt ILIKE '%BRIDGE%'
