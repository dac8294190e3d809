-- The fewest alliances from each group to the five named groups with the most casualties.
WITH RECURSIVE links AS MATERIALIZED {{alliance_links}},
origins AS (
    SELECT group_name
    FROM {{wide_facts}}
    WHERE group_name <> 'Unknown'
    GROUP BY group_name
    ORDER BY sum(coalesce(nkill, 0)::BIGINT + coalesce(nwound, 0)) DESC, group_name
    LIMIT 5
), walks AS (
    SELECT group_name AS node, 0 AS hops, group_name AS origin FROM origins
    UNION
    SELECT neighbour, hops + 1, origin
    FROM walks JOIN links USING (node)
    WHERE hops < (SELECT count(DISTINCT node) FROM links)
)
SELECT node AS group_name, min(hops) AS hops, first(origin ORDER BY hops, origin) AS nearest_origin
FROM walks
GROUP BY node
