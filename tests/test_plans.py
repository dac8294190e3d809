"""Check physical plans for scalability problems that small datasets would not reveal."""

import re

import pytest

from tocsin.jobs import JOBS
from tocsin.schemas import NEWS_PAGES
from tocsin.search.keyword_index import build_keyword_index, events_with_words
from tocsin.sources.news_pages import explode_articles
from tocsin.sources.tables import read_table

# Jobs that return their whole computation as one lazy plan.
LAZY_JOBS = [
    "approx_severity_percentiles",
    "audit_warehouse_integrity",
    "avg_casualties_per_region",
    "casualty_rollup",
    "co_perpetrator_pairs",
    "geocode_places",
    "group_attack_waves",
    "group_profiles",
    "groups_with_same_targets_in_region",
    "map_density_grid",
    "match_secondary_to_stored",
    "monthly_spikes_by_country",
    "most_active_groups_by_region",
    "search_events_in_date_range",
    "search_news_articles",
    "shared_targets_by_country",
    "yearly_change_per_region",
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_avoid_broadcast_cross_join_and_single_partition(
    as_if_large, sample_dir, name
):
    plan = get_physical_plan(JOBS[name](as_if_large, sample_dir))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


def test_report_prunes_unused_fact_columns(as_if_large, sample_dir):
    plan = get_physical_plan(JOBS["year_over_year_change"](as_if_large, sample_dir))
    assert (
        "ReadSchema: struct<event_id:bigint,date_id:bigint,location_id:bigint>" in plan
    )


def test_ranking_applies_window_group_limit_before_shuffle(as_if_large, sample_dir):
    plan = get_physical_plan(
        JOBS["most_active_groups_by_region"](as_if_large, sample_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_article_filters_do_not_reparse_json(spark, sample_dir):
    articles = explode_articles(read_table(spark, sample_dir, NEWS_PAGES))
    plan_lines = get_physical_plan(articles.where("uri IS NOT NULL")).splitlines()
    assert not [
        line for line in plan_lines if "from_json" in line and "Project" not in line
    ]


def test_term_filter_is_pushed_down_to_index_scan(spark, awkward_dir, tmp_path):
    build_keyword_index(spark, awkward_dir, str(tmp_path))
    assert "PushedFilters: [In(term" in get_physical_plan(
        events_with_words(spark, "unread", ["old", "bridge"], str(tmp_path))
    )
