-- Patterns of two to four traits that one event in two hundred has.
WITH known AS (
    SELECT region_txt, attacktype_name, targettype_name, group_name, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY region_txt) / n AS region_share,
           count(*) OVER (PARTITION BY attacktype_name) / n AS attack_share,
           count(*) OVER (PARTITION BY targettype_name) / n AS target_share,
           count(*) OVER (PARTITION BY group_name) / n AS group_share
    FROM {{wide_facts}}
    WHERE 'Unknown' NOT IN (region_txt, attacktype_name, targettype_name, group_name)
)
SELECT region_txt, attacktype_name, targettype_name, group_name, count(*) AS n_events,
       count(*) / max(n) AS support,
       support / if(region_txt IS NULL, 1, max(region_share))
               / if(attacktype_name IS NULL, 1, max(attack_share))
               / if(targettype_name IS NULL, 1, max(target_share))
               / if(group_name IS NULL, 1, max(group_share)) AS lift
FROM known
GROUP BY CUBE (region_txt, attacktype_name, targettype_name, group_name)
HAVING bit_count(grouping(region_txt, attacktype_name, targettype_name, group_name)) <= 2
   AND count(*) * 200 >= max(n)
