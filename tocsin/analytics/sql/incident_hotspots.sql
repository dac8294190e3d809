-- Connected areas of quarter-degree cells with at least five facts each.
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor((latitude + 90) * 4)::INT AS y, floor((longitude + 180) * 4)::INT % 1440 AS x,
           count(*) AS n_events, coalesce(sum(nkill), 0) AS nkill
    FROM {{wide_facts}}
    WHERE is_located
    GROUP BY ALL
    HAVING n_events >= 5
), touching AS MATERIALIZED (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1439)
), reached AS (
    SELECT y * 1440 + x AS start, y, x FROM dense
    UNION
    SELECT start, next_y, next_x FROM reached JOIN touching USING (y, x)
), labelled AS (
    SELECT y, x, min(start) AS first_cell FROM reached GROUP BY ALL
)
SELECT first_cell // 1440 AS cell_row, first_cell % 1440 AS cell_col, count(*) AS n_cells,
       sum(n_events)::BIGINT AS n_events, sum(nkill)::BIGINT AS nkill
FROM dense JOIN labelled USING (y, x)
GROUP BY first_cell
