"""Registry of jobs runnable by name. Each takes a SparkSession, then directories and options."""

from tocsin.analytics import (
    alliances,
    casualties,
    diversity,
    geography,
    groups,
    patterns,
    targets,
    trends,
)
from tocsin.feeds import main_feed, news_feed, secondary_feed
from tocsin.learning import (
    attribution,
    fatalities,
    forecast,
    group_families,
    linkage,
    topics,
    weapons,
)
from tocsin.maps import density, geojson, markers, points, saved_maps
from tocsin.plans import (
    bulk_load,
    dimension_merges,
    incremental,
    layout,
    location_repair,
    monthly_summary,
    refresh,
    release,
    staging,
    wide_table,
)
from tocsin.quality import constraints, duplicates, integrity, profiles
from tocsin.search import by_id, events, keyword_index, news, relevance, saved_searches
from tocsin.sources import csv_files, database, warehouse
from tocsin.streaming import alerts, ingest, leaderboard, monitors

JOBS_BY_TOPIC = {
    "Feeds": (
        csv_files.extract_incidents,
        main_feed.clean_incidents,
        secondary_feed.conform_secondary,
        secondary_feed.quarantine_secondary_rejects,
        news_feed.scan_news_pages,
        news_feed.conform_articles,
        news_feed.geocode_places,
    ),
    "Building the warehouse": (
        bulk_load.load_incident_csv,
        staging.stage_incident_csv,
        staging.transform_incidents_to_star,
        staging.load_staged_tables,
        refresh.refresh_all_feeds,
        bulk_load.build_dim_date,
        bulk_load.build_dim_location,
        bulk_load.build_dim_attack_type,
        bulk_load.build_dim_target_type,
        bulk_load.build_dim_group,
        bulk_load.build_fact_events,
    ),
    "Adding to the warehouse": (
        incremental.load_secondary_csv,
        incremental.assign_event_ids,
        incremental.insert_new_facts,
        release.diff_incident_release,
        release.upsert_incident_release,
        dimension_merges.merge_dim_date,
        dimension_merges.merge_dim_location,
        dimension_merges.merge_name_dimensions,
        monthly_summary.refresh_monthly_summary,
    ),
    "Maintaining the warehouse": (
        warehouse.copy_warehouse,
        database.import_database,
        database.export_database,
        layout.cluster_warehouse_tables,
        layout.compact_deliveries,
        wide_table.denormalize_events,
        location_repair.backfill_location_gaps,
        location_repair.locate_unknown_countries,
        location_repair.compact_duplicate_locations,
    ),
    "Streams": (
        ingest.start_news_ingest,
        ingest.start_secondary_ingest,
        alerts.stream_keyword_alerts,
        monitors.stream_daily_outlet_counts,
        monitors.stream_feed_health,
        monitors.stream_rolling_country_counts,
        leaderboard.stream_severity_leaderboard,
    ),
    "Casualties and trends": (
        casualties.most_lethal_attack_types,
        casualties.avg_casualties_per_region,
        casualties.top_5_groups_casualties,
        casualties.casualty_rollup,
        casualties.approx_severity_percentiles,
        trends.attack_trends,
        trends.year_over_year_change,
        trends.yearly_change_per_region,
        trends.monthly_spikes_by_country,
        patterns.frequent_incident_patterns,
    ),
    "Groups": (
        groups.most_active_groups_by_region,
        groups.groups_in_same_attack,
        groups.group_profiles,
        groups.group_attack_waves,
        groups.group_spread_by_year,
        diversity.regions_with_most_unique_groups,
        diversity.regions_with_high_group_diversity,
        diversity.approx_group_diversity,
        targets.groups_with_same_targets_in_region,
        targets.groups_with_similar_target_preferences,
        targets.shared_targets_by_country,
        targets.similar_target_groups,
        targets.approx_similar_groups,
    ),
    "Alliances": (
        alliances.co_perpetrator_pairs,
        alliances.alliance_networks,
        alliances.alliance_hops,
        alliances.alliance_communities,
        alliances.group_influence_rank,
    ),
    "Places and maps": (
        geography.incident_hotspots,
        geography.near_repeat_counts,
        geography.group_median_centres,
        markers.markers_severity,
        markers.markers_yearly_change,
        markers.markers_active_groups,
        markers.markers_group_targets,
        markers.markers_unique_groups,
        markers.markers_group_diversity,
        saved_maps.answer_map_requests,
        geojson.export_marker_features,
        density.map_density_grid,
        points.sample_map_points,
    ),
    "Search": (
        events.search_events_by_keyword,
        events.search_events_by_date_parts,
        events.search_events_in_date_range,
        events.export_event_documents,
        by_id.lookup_events_by_id,
        saved_searches.answer_search_requests,
        saved_searches.saved_search_documents,
        relevance.rank_search_results,
        keyword_index.build_keyword_index,
        keyword_index.events_with_words,
        news.search_news_articles,
        news.link_news_to_incidents,
    ),
    "Quality": (
        integrity.audit_warehouse_integrity,
        constraints.enforce_warehouse_constraints,
        profiles.table_row_counts,
        profiles.profile_raw_incidents,
        profiles.reconcile_feed_counts,
        profiles.reject_bad_records,
        duplicates.match_secondary_to_stored,
        duplicates.group_name_variants,
    ),
    "Models": (
        attribution.attribute_unknown_perpetrators,
        weapons.classify_weapon_from_description,
        fatalities.impute_missing_fatalities,
        forecast.forecast_monthly_events,
        group_families.cluster_groups_by_targets,
        topics.description_topics,
        linkage.resolve_events_across_feeds,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
