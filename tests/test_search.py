"""Test search options and the files that search jobs read and write."""

import json
from itertools import product

import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tests.tables import (
    make_article,
    generate_edge_case_tables,
    make_news_page,
    write_tables,
)
from tocsin.maps.saved_maps import answer_map_requests
from tocsin.search.events import search_events, search_events_by_keyword
from tocsin.search.keyword_index import build_keyword_index, events_with_words
from tocsin.search.news import search_news_articles
from tocsin.search.saved_searches import answer_search_requests
from tocsin.sources import requests
from tocsin.sources.warehouse import open_star
from tocsin.sql_definitions import load_sql_definition
from tocsin.streaming.alerts import stream_keyword_alerts

DATE_BOUNDS = {"start_date": "2000-1-1", "end_date": "2003-02-28"}


@pytest.mark.parametrize(
    ("options", "event_ids"),
    [
        ({"phrase": ""}, [1, 2, 3, 4, 5, 6, 7]),
        ({"phrase": "BÉ_A"}, [3, 5, 6]),
        ({"phrase": "beta"}, []),
        ({"phrase": "land", "limit": 2}, [1, 2]),
        (DATE_BOUNDS, [1, 2, 4, 5, 7]),
        ({**DATE_BOUNDS, "date_mode": "parts"}, [1, 2, 4, 5]),
        ({"start_date": "2003-01-01"}, [1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_search_options(spark, small_warehouse, options, event_ids):
    hits_df = search_events(open_star(spark, small_warehouse), **options)
    assert sorted(row.event_id for row in hits_df.collect()) == event_ids


@pytest.mark.parametrize(
    "options", [{"limit": -1}, {"end_date": "2001-02-30"}, {"date_mode": "x"}]
)
def test_invalid_options_raise_value_error(spark, small_warehouse, options):
    with pytest.raises(ValueError):
        search_events(open_star(spark, small_warehouse), **options)


def test_hits_are_written_as_nested_json(spark, small_warehouse, tmp_path):
    search_events_by_keyword(spark, small_warehouse, "béta", 1, str(tmp_path))
    (output_file,) = tmp_path.rglob("*.json")
    assert json.loads(output_file.read_bytes()) == {
        "event_id": 3,
        "date": "2001-0-0",
        "location": {
            "city": "Béta",
            "country": "Bland",
            "latitude": 12,
            "longitude": 22,
        },
        "attack_type": "Bombing",
        "group": "G1",
        "fatalities": 1,
        "injuries": 0,
        "description": None,
    }


def test_invalid_search_requests_are_reported(spark, tmp_path):
    search_requests = [
        (1, "historic", "x", None, "never"),
        (2, "combined", "x", None, "never"),
        (3, "keywords", "x", -1),
        (4, "news", "x", -1),
    ]
    answer_search_requests(
        spark, write_tables(tmp_path, search_requests=search_requests), str(tmp_path)
    )
    invalid_df = spark.read.json(str(tmp_path / "void_search_requests"))
    assert_same_rows(invalid_df.select("request_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    "job", [answer_search_requests, answer_map_requests, stream_keyword_alerts]
)
def test_requests_spanning_multiple_batches_match_sql(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(requests, "REQUESTS_PER_PASS", 2)
    searches = product(["keywords", "news"], ["bridge", "fire", "caf_"])
    request_tables = {
        "search_requests": [
            (request_id, *search) for request_id, search in enumerate(searches)
        ],
        "map_requests": [
            (request_id, "avg_casualties_per_region", "o" * request_id)
            for request_id in range(3)
        ],
    }
    data_dir = write_tables(tmp_path, **generate_edge_case_tables() | request_tables)
    assert_same_rows(
        job(spark, data_dir),
        run_sql_on_parquet(load_sql_definition(job.__name__), data_dir),
    )


def test_keyword_index_returns_events_matching_all_terms(spark, awkward_dir, tmp_path):
    build_keyword_index(spark, awkward_dir, str(tmp_path))
    expected = run_sql_on_parquet(
        f"""SELECT event_id, sum(n_occurrences)::BIGINT AS n_occurrences
            FROM ({load_sql_definition("keyword_postings")})
            WHERE term IN ('café', 'aland') GROUP BY event_id HAVING count(*) = 2""",
        awkward_dir,
    )
    assert expected.num_rows
    hits_df = events_with_words(spark, "unread", ["CAFÉ, Aland", "café"], str(tmp_path))
    assert_same_rows(hits_df.drop("request_id"), expected)


def test_news_search_uses_only_first_fetched_version_of_each_article(spark, tmp_path):
    def make_dated_article(uri, **text_fields):
        return make_article(uri, "2022-12-05", **text_fields)

    pages = [
        make_news_page(
            2,
            make_dated_article("1", title="Ferry shut"),
            make_dated_article("4", body="the ferry\nis shut"),
        ),
        make_news_page(
            1,
            make_dated_article("1", title="Calm"),
            make_dated_article("2", title="ferry", body="shut"),
        ),
        make_news_page(3, make_dated_article("3", title="FERRY SHUT")),
    ]
    data_dir = write_tables(tmp_path, news_pages=pages)
    for limit, expected in ((None, [(3,), (4,)]), (1, [(3,)])):
        hits_df = search_news_articles(spark, data_dir, "ferry%shut", limit)
        assert_same_rows(hits_df.select("event_id"), expected)
