-- How each event of a release differs from its stored rows.
WITH latest AS (
    SELECT * FROM {{clean_incidents}}
    WHERE eventid IS NOT NULL
    QUALIFY src_order = max(src_order) OVER (PARTITION BY eventid)
),
compared AS (
    SELECT eventid, count(stored.event_id) AS n_stored,
           (max(latest.nkill) - coalesce(sum(stored.nkill), 0))::BIGINT AS nkill_change,
           (max(latest.nwound) - coalesce(sum(stored.nwound), 0))::BIGINT AS nwound_change,
           [if(bool_or(stored.attacktype_name IS DISTINCT FROM latest.attacktype1_txt),
               'attacktype_name', NULL),
            if(bool_or(stored.city IS DISTINCT FROM latest.city), 'city', NULL),
            if(bool_or(stored.country_txt IS DISTINCT FROM latest.country_txt), 'country_txt', NULL),
            if(bool_or(stored.iday IS DISTINCT FROM latest.iday), 'iday', NULL),
            if(bool_or(stored.imonth IS DISTINCT FROM latest.imonth), 'imonth', NULL),
            if(bool_or(stored.iyear IS DISTINCT FROM latest.iyear), 'iyear', NULL),
            if(bool_or(stored.latitude IS DISTINCT FROM latest.latitude), 'latitude', NULL),
            if(bool_or(stored.longitude IS DISTINCT FROM latest.longitude), 'longitude', NULL),
            if(bool_or(stored.nkill IS DISTINCT FROM latest.nkill), 'nkill', NULL),
            if(bool_or(stored.nwound IS DISTINCT FROM latest.nwound), 'nwound', NULL),
            if(bool_or(stored.primary_group IS DISTINCT FROM nullif(gname, 'None')),
               'primary_group', NULL),
            if(bool_or(stored.region_txt IS DISTINCT FROM latest.region_txt), 'region_txt', NULL),
            if(bool_or(stored.secondary_group IS DISTINCT FROM nullif(gname2, 'None')),
               'secondary_group', NULL),
            if(bool_or(stored.targettype_name IS DISTINCT FROM latest.targtype1_txt),
               'targettype_name', NULL),
            if(bool_or(stored.tertiary_group IS DISTINCT FROM nullif(gname3, 'None')),
               'tertiary_group', NULL)] AS differing
    FROM latest LEFT JOIN {{denormalize_events}} stored ON stored.event_id = eventid
    GROUP BY eventid
)
SELECT eventid AS event_id,
       CASE WHEN n_stored = 0 THEN 'new'
            WHEN list_count(differing) > 0 THEN 'revised' ELSE 'unchanged' END AS status,
       n_stored,
       [name FOR name IN differing IF name IS NOT NULL AND n_stored > 0] AS changed_fields,
       nkill_change, nwound_change
FROM compared
