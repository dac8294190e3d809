"""Test reports, map layers and their options against hand-computed results for ten records."""

import json

import pytest

from tests.comparison import assert_same_rows
from tests.tables import write_tables
from tocsin.analytics import casualties, diversity, groups, targets, trends
from tocsin.maps import markers
from tocsin.maps.saved_maps import answer_map_requests


def test_attack_types_are_sorted_by_severity_in_result_and_json(
    spark, small_warehouse, tmp_path
):
    ranking = casualties.most_lethal_attack_types(
        spark, small_warehouse, str(tmp_path)
    ).collect()
    assert ranking == [("Bombing", 13), ("Assault", 11), ("Arson", 3)]
    lines = "".join(
        path.read_text() for path in sorted(tmp_path.rglob("*.json"))
    ).splitlines()
    assert list(map(json.loads, lines)) == [row.asDict() for row in ranking]


def test_countries_by_severity(spark, small_warehouse):
    expected = [
        ("Bland", 16 / 3, 12, 22),
        ("Cland", 3, 0, 180),
        ("Aland", 8 / 3, 31 / 3, 61 / 3),
    ]
    assert (
        casualties.avg_casualties_per_region(spark, small_warehouse).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("region", "top", "countries"),
    [
        ("nor", None, ["Bland", "Aland"]),
        ("N_rth", 1, ["Bland"]),
        ("", 0, ["Bland", "Cland", "Aland"]),
        ("a\\b", None, []),
    ],
)
def test_region_filter_and_top_n_limit(spark, small_warehouse, region, top, countries):
    result_df = casualties.avg_casualties_per_region(
        spark, small_warehouse, region, top
    )
    assert [row.country_txt for row in result_df.collect()] == countries


def test_groups_by_casualties(spark, small_warehouse):
    expected = [("G1", 10), ("Unknown", 5), ("G3", 2), ("G2", 1)]
    assert (
        casualties.top_5_groups_casualties(spark, small_warehouse).collect() == expected
    )


def test_fact_with_null_injuries_counts_only_when_deaths_are_summed_separately(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        dim_attack_type=[(1, "Arson")],
        dim_group=[(1, "Red")],
        fact_events=[
            (1, 1, 1, 1, 1, 1, None, None, 10, None),
            (2, 1, 1, 1, 1, 1, None, None, 1, 1),
        ],
    )
    assert casualties.most_lethal_attack_types(spark, data_dir).collect() == [
        ("Arson", 23)
    ]
    assert casualties.top_5_groups_casualties(spark, data_dir).collect() == [("Red", 2)]


def test_trends(spark, small_warehouse):
    monthly_counts = [
        (2000, 1, 2),
        (2001, 0, 1),
        (2001, 6, 1),
        (2003, 2, 2),
        (2003, 12, 1),
    ]
    assert trends.attack_trends(spark, small_warehouse).collect() == monthly_counts
    north = ("North", 75, 10, 20)
    south = ("South", 0, 0, 180)
    assert trends.yearly_change_per_region(spark, small_warehouse, top=1).collect() == [
        north
    ]
    assert trends.yearly_change_per_region(
        spark, small_warehouse, "SOUTH"
    ).collect() == [south]


def test_most_active_groups(spark, small_warehouse):
    result_df = groups.most_active_groups_by_region(
        spark, small_warehouse, "north", limit=2
    )
    assert_same_rows(
        result_df.select("rank", "group_name", "event_count"),
        [(1, "G1", 3), (2, "G2", 2)],
    )
    assert (
        groups.most_active_groups_by_region(spark, small_warehouse, limit=None).count()
        == 4
    )


@pytest.mark.parametrize(
    ("event_id", "expected"),
    [(1, [(1, ["G1", "G2"])]), (3, [(3, ["G1", "G4"])]), (8, []), (0, [])],
)
def test_groups_in_same_attack_filters_by_event_id(
    spark, small_warehouse, event_id, expected
):
    assert (
        groups.groups_in_same_attack(spark, small_warehouse, event_id).collect()
        == expected
    )


def test_targets_are_filtered_by_location(spark, small_warehouse):
    result_df = targets.groups_with_same_targets_in_region(
        spark, small_warehouse, "north", "BÉT"
    )
    expected = [("Business", "G1"), ("Police", "G1"), ("Police", "Unknown")]
    assert_same_rows(result_df, [("North", *pair, 12, 22) for pair in expected])


def test_diversity_filters_before_counting_and_breaks_ties_by_name(
    spark, small_warehouse
):
    def get_ranking(job, **options):
        return [row[1:4] for row in job(spark, small_warehouse, **options).collect()]

    by_type = diversity.regions_with_most_unique_groups
    by_country = diversity.regions_with_high_group_diversity
    assert get_ranking(by_type, limit=1) == [("Assault", 2, ["G2", "Unknown"])]
    assert get_ranking(by_type, city="alpha") == [
        ("Bombing", 2, ["G1", "G2"]),
        ("Assault", 1, ["G2"]),
    ]
    assert get_ranking(by_country, country="bl", limit=0) == [
        ("Bland", 2, ["G1", "Unknown"])
    ]


def test_equator_markers_are_dropped_unless_keep_zero_is_set(
    spark, small_warehouse, tmp_path
):
    def get_severity_markers(keep_zero):
        markers_df = markers.markers_severity(
            spark, small_warehouse, str(tmp_path), keep_zero
        )
        return markers_df.select("marker_no", "radius", "popup")

    group_markers_df = markers.markers_active_groups(
        spark, small_warehouse, str(tmp_path)
    )
    assert get_severity_markers(keep_zero=True).count() == 3
    assert_same_rows(
        get_severity_markers(keep_zero=False),
        [
            (1, 5, "Region: Bland, Avg Casualties: 5.33"),
            (3, 5, "Region: Aland, Avg Casualties: 2.67"),
        ],
    )
    assert group_markers_df.where("lat = 0").first().popup == (
        "Region: South<br>Top Group: G3 (1 events)<br><b>Top 5 Groups:</b><br>G3: 1 events"
    )


def test_map_results_are_partitioned_by_request_and_invalid_requests_reported(
    spark, tmp_path
):
    layer = "avg_casualties_per_region"
    data_dir = write_tables(
        tmp_path,
        dim_location=[(1, "North", "Aland", "Alpha", 1.0, 2.0)],
        fact_events=[{"location_id": 1, "nkill": 900, "nwound": 0}],
        map_requests=[
            (1, layer),
            (2, "heat"),
            (3, layer, None, None, None, -1),
            (4, layer, "south"),
        ],
    )
    answer_map_requests(spark, data_dir, str(tmp_path))
    (partition_dir,) = (tmp_path / "map_answers").glob("request_id=*")
    assert (
        partition_dir.name,
        spark.read.parquet(str(partition_dir)).first().radius,
    ) == ("request_id=1", 20)
    invalid_df = spark.read.json(str(tmp_path / "invalid_map_requests"))
    assert_same_rows(invalid_df.select("request_id"), [(2,), (3,)])
