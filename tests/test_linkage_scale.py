"""Test that record linkage shuffles each report or text about once. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.plan_metrics import recorded
from tocsin.learning.linkage import SECONDARY_DAY_LAGS, link_reports
from tocsin.operators.mentions import find_mentions
from tocsin.workspace import materialize

N_REPORTS = 3000


@pytest.mark.parametrize(
    ("happened", "reported"),
    [("2020-12-31", "2021-01-01"), ("2021-01-02", "2020-12-31")],
)
def test_reports_are_not_shuffled_once_per_day_lag(
    as_if_large, tmp_path, happened, reported
):
    cities = as_if_large.range(N_REPORTS).selectExpr(
        "id AS record_id",
        "concat('main:', id) AS master_id",
        "concat('port ', id) AS phrase",
    )
    reports = cities.selectExpr("*", "'aland' AS country", f"DATE '{reported}' AS day")
    # Shift the second half of the incidents by a year, so they should not match.
    incidents = cities.where("record_id < 40").selectExpr(
        "*",
        "if(record_id % 2 = 0, 'aland', NULL) AS country",
        f"add_months(DATE '{happened}', if(record_id < 20, 0, record_id % 2 * 24 - 12)) AS day",
    )
    with recorded("shuffleRecordsWritten") as shuffle_record_counts:
        links = materialize(
            link_reports(reports, incidents, SECONDARY_DAY_LAGS, (), str(tmp_path))
        )
    assert_same_rows(links, [(i, f"main:{i}", 0.95) for i in range(20)])
    assert max(shuffle_record_counts) <= 2 * N_REPORTS


def test_full_text_is_not_shuffled_once_per_token(as_if_large):
    n_words = 500
    title = "New Port " + "calm " * n_words + "Alpha, new"
    texts = as_if_large.range(2).withColumn("title", F.concat(F.lit(title + " "), "id"))
    phrases = as_if_large.sql(
        "VALUES ('new port'), ('new town'), ('alpha'), (NULL) AS t(phrase)"
    )
    with recorded("dataSize") as shuffle_bytes:
        mentions = materialize(find_mentions(texts, "title", phrases))
    assert_same_rows(
        mentions, [(phrase, i) for i in range(2) for phrase in ("new port", "alpha")]
    )
    assert sum(shuffle_bytes) <= 2 * n_words * 200
