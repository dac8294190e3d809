-- Every second-feed record with its date and counts, each null if it cannot be read.
SELECT s.*,
       CASE WHEN regexp_full_match(event_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
            THEN try_strptime(event_date, '%d-%b-%y')::DATE END AS day,
       CASE WHEN coalesce(fatalities, '') IN {{missing_markers}} THEN 0
            WHEN regexp_full_match(fatalities, {{numeral}})
            THEN try_cast(trunc(try_cast(fatalities AS DOUBLE)) AS INT) END AS nkill,
       CASE WHEN coalesce(injuries, '') IN {{missing_markers}} THEN 0
            WHEN regexp_full_match(injuries, {{numeral}})
            THEN try_cast(trunc(try_cast(injuries AS DOUBLE)) AS INT) END AS nwound
FROM secondary_raw s
