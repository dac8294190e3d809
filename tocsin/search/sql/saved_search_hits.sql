-- The numbered hits of every valid saved event search.
WITH bounded AS (
    SELECT *,
           if(endpoint = 'combined', [nullif(start_date, ''), nullif(end_date, '')], []) AS written,
           [if(regexp_full_match(bound, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}'),
               try(make_date(split_part(bound, '-', 1)::INT, split_part(bound, '-', 2)::INT,
                             split_part(bound, '-', 3)::INT)), NULL)
            FOR bound IN written] AS bounds,
           '%' || keywords || '%' AS phrase
    FROM search_requests
    WHERE endpoint IN ('keywords', 'historic', 'combined') AND coalesce(max_rows, 0) >= 0
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY event_id, date_id, location_id, attacktype_id, targettype_id,
                                   primary_group_id, secondary_group_id, tertiary_group_id,
                                   nkill, nwound, description) AS hit_no,
       hit.*, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM bounded, {{searchable_events}}
WHERE list_count(written) = list_count(bounds)
  AND (coalesce(keywords, '') = ''
       OR description ILIKE phrase OR city ILIKE phrase OR country_txt ILIKE phrase)
  AND (list_count(bounds) < 2 OR event_date BETWEEN bounds[1] AND bounds[2])
QUALIFY coalesce(max_rows, 0) = 0 OR hit_no <= max_rows
