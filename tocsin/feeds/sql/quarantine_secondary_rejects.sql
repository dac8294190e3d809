-- The second-feed records that cannot be loaded, with the first thing wrong in each.
SELECT src_order,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN nwound IS NULL THEN 'bad_injuries'
            ELSE 'bad_fatalities' END AS reason,
       CASE WHEN day IS NULL THEN event_date
            WHEN nwound IS NULL THEN injuries
            ELSE fatalities END AS bad_value
FROM {{validated_secondary}}
WHERE day IS NULL OR nkill IS NULL OR nwound IS NULL
