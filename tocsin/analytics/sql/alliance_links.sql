-- Each pair of allies in both directions.
SELECT unnest([group_a, group_b]) AS node, unnest([group_b, group_a]) AS neighbour,
       n_events AS weight
FROM {{co_perpetrator_pairs}}
