"""Test that ID lookups skip data and exports are directly readable. All records are synthetic."""

import json

from tests.small_case import read_data_files
from tests.tables import write_tables
from tocsin.maps.geojson import export_marker_features
from tocsin.maps.markers import LAYERS, markers_severity
from tocsin.maps.saved_maps import answer_map_requests
from tocsin.schemas import FACT_EVENTS
from tocsin.search.by_id import lookup_events_by_id
from tocsin.search.saved_searches import saved_search_documents
from tocsin.sources.warehouse import Warehouse


def make_facts_with_ids(spark, *range_args):
    ids_df = spark.range(*range_args, numPartitions=1).toDF("event_id")
    return {FACT_EVENTS: ids_df.to(FACT_EVENTS.schema)}


def test_lookup_skips_non_matching_files_with_overlapping_id_ranges(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for start_id in range(4):
        warehouse.append(str(start_id), make_facts_with_ids(spark, start_id, 4000, 4))
    matched_df = warehouse.star().facts.where("event_id = 2001")
    assert len(matched_df.collect()) == 1
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_lookup_reuses_id_store_and_finds_appended_facts(
    spark, small_warehouse, tmp_path
):
    store_dir = str(tmp_path / "store")

    def look_up(event_ids):
        matched_df = lookup_events_by_id(
            spark, small_warehouse, event_ids, store_dir, str(tmp_path)
        )
        missing_df = spark.read.parquet(str(tmp_path / "absent_ids"))
        return [
            sorted(row.event_id for row in df.collect())
            for df in (matched_df, missing_df)
        ]

    assert look_up([3, 3, 50]) == [[3], [50]]
    Warehouse(spark, store_dir).append("later", make_facts_with_ids(spark, 50, 52))
    files_before = read_data_files(store_dir)
    assert look_up(50) == [[50], []]
    assert read_data_files(store_dir) == files_before


def test_exports_one_feature_collection_per_layer(spark, small_warehouse, tmp_path):
    features = export_marker_features(
        spark, small_warehouse, output_dir=str(tmp_path)
    ).collect()
    for layer in LAYERS:
        expected = [
            row.asDict(recursive=True)
            for row in features
            if row.properties.layer == layer
        ]
        expected.sort(key=lambda feature: feature["properties"]["marker_no"])
        geojson = json.loads(
            (tmp_path / "marker_features" / f"{layer}.geojson").read_bytes()
        )
        assert expected and geojson == {
            "type": "FeatureCollection",
            "features": expected,
        }


def test_saved_search_documents_are_partitioned_by_request_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        search_requests=[(1, "keywords", "ferry"), (2, "keywords", "bus")],
        dim_date=[(1, 2020, 1, 2)],
        dim_location=[(1,)],
        fact_events=[
            {"date_id": 1, "location_id": 1, "description": x} for x in ("ferry", "bus")
        ],
    )
    saved_search_documents(spark, data_dir, str(tmp_path))
    (document_path,) = tmp_path.glob("search_documents/request_id=1/*.json")
    document = json.loads(document_path.read_bytes())
    assert document["event_id"] is None
    assert (document["date"], document["description"]) == ("2020-1-2", "ferry")


def test_popups_use_half_even_rounding(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        map_requests=[(1, "avg_casualties_per_region")],
        dim_location=[(1, "North", "Aland", "Alpha", 1.0, 1.0)],
        fact_events=[
            {"location_id": 1, "nkill": 0, "nwound": n} for n in [107] + [0] * 39
        ],
    )
    for job in (markers_severity, answer_map_requests):
        assert (
            job(spark, data_dir).first().popup == "Region: Aland, Avg Casualties: 2.68"
        )
