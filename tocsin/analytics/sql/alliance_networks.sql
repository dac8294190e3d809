-- Each allied group with the network that it belongs to.
WITH RECURSIVE links AS MATERIALIZED {{alliance_links}},
reached AS (
    SELECT node AS start, node FROM links
    UNION
    SELECT start, neighbour FROM reached JOIN links USING (node)
)
SELECT start AS group_name, min(node) AS network, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE links.node = start) AS n_allies
FROM reached
GROUP BY start
