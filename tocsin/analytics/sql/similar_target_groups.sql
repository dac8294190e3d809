-- For each group, the three of the fifty most active groups with the most similar targets.
WITH counts AS {{target_counts}},
sizes AS (
    SELECT group_name, sum(n) AS n_events, sqrt(sum(n * n)) AS length FROM counts GROUP BY ALL
), majors AS (
    FROM sizes ORDER BY n_events DESC, group_name LIMIT 50
), cosines AS (
    SELECT a.group_name, b.group_name AS similar_group,
           sum(a.n * b.n) / any_value(s.length * m.length) AS similarity
    FROM counts a
    JOIN counts b ON b.targettype_name = a.targettype_name AND b.group_name <> a.group_name
    JOIN sizes s ON s.group_name = a.group_name
    JOIN majors m ON m.group_name = b.group_name
    GROUP BY ALL
)
SELECT group_name,
       row_number() OVER (
           PARTITION BY group_name ORDER BY round(similarity, 9) DESC, similar_group)::INT AS rank,
       similar_group, similarity
FROM cosines
QUALIFY rank <= 3
