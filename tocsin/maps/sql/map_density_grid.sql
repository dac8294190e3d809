-- Events and casualties per cell on three grids.
SELECT zoom, floor((latitude + 90) / size)::INT AS cell_row,
       floor((if(longitude = 180, -180, longitude) + 180) / size)::INT AS cell_col,
       count(*) AS n_events,
       coalesce(sum(nkill), 0)::BIGINT AS nkill, coalesce(sum(nwound), 0)::BIGINT AS nwound
FROM {{wide_facts}}, (VALUES (0, 8), (1, 1), (2, 0.125)) grids(zoom, size)
WHERE on_globe
GROUP BY ALL
