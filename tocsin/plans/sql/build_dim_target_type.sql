-- The main feed's target types, numbered by first appearance.
SELECT row_number() OVER (ORDER BY min(src_order)) AS targettype_id,
       targtype1_txt AS targettype_name
FROM {{clean_incidents}}
GROUP BY targtype1_txt
