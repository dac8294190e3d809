-- Events, casualties and groups from the world down to country and year.
SELECT (3 - bit_count(grouping(region_txt, country_txt, iyear)))::INT AS depth,
       region_txt, country_txt, iyear, count(*) AS n_events, count(*) FILTER (nkill > 0) AS n_fatal,
       coalesce(sum(nkill), 0)::BIGINT AS nkill, coalesce(sum(nwound), 0)::BIGINT AS nwound,
       count(DISTINCT primary_group_id) AS n_groups
FROM fact_events JOIN dim_date USING (date_id) JOIN dim_location USING (location_id)
GROUP BY ROLLUP (region_txt, country_txt, iyear)
