-- The main feed's attack types, numbered by first appearance.
SELECT row_number() OVER (ORDER BY min(src_order)) AS attacktype_id,
       attacktype1_txt AS attacktype_name
FROM {{clean_incidents}}
GROUP BY attacktype1_txt
