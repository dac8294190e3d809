-- Groups whose folded names are equal or one edit apart. DuckDB's own edit distance counts bytes,
-- so it only rules out the pairs that are clearly too far apart.
WITH folded AS (
    SELECT *, regexp_replace(lower(group_name), '[^\p{L}\p{Nd}]', '', 'g') AS text
    FROM dim_group
    WHERE text <> ''
), close AS MATERIALIZED (
    SELECT a.group_id AS group_id_a, b.group_id AS group_id_b,
           a.group_name AS name_a, b.group_name AS name_b, a.text AS a, b.text AS b
    FROM folded a JOIN folded b ON a.group_id < b.group_id
    WHERE if(abs(length(a.text) - length(b.text)) <= 1, levenshtein(a.text, b.text) <= 4, false)
)
SELECT * EXCLUDE (a, b), (a <> b)::INT AS distance
FROM close
WHERE list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
    FOR i IN range(length(a) + 1)
])
