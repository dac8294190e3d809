"""Test joins, row numbering and ranking on data with skewed keys."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tocsin.functions.literals import create_local_df
from tocsin.operators.numbering import (
    add_row_number_after_max,
    add_row_number,
    add_row_number_per_group,
)
from tocsin.operators.ranking import SMALL_LIMIT, top_per_group, top_rows
from tocsin.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    skew_aware_join,
    deterministic_salt,
)
from tocsin.plans.layout import cluster_by

N_ROWS = 30_000


def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and another third a null key."""
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key"
    )


def names(spark):
    return spark.range(5000).selectExpr(
        "nullif(id, 0) AS key", "concat('name ', id) AS name"
    )


def largest_partition_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in partition_sizes) / sum(
        size for _, size in partition_sizes
    )


@pytest.fixture
def many_partitions(as_if_large):
    original_partitions = as_if_large.conf.get("spark.sql.shuffle.partitions")
    as_if_large.conf.set("spark.sql.shuffle.partitions", "16")
    yield as_if_large
    as_if_large.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, how, null_safe):
    df = skewed(as_if_large)
    lookup_df = names(as_if_large)
    condition = F.expr("key <=> other" if null_safe else "key = other")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    result_df = skew_aware_join(df, lookup_df, "key", how, null_safe=null_safe)
    assert_same_rows(result_df.select(expected_df.columns), expected_df)


def test_only_frequent_keys_are_hot(many_partitions):
    assert len(HotKeys(skewed(many_partitions), ["key"]).pieces) == 2


def test_skew_aware_join_distributes_hot_keys_across_partitions(many_partitions):
    df = skewed(many_partitions)
    lookup_df = names(many_partitions)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.33
    assert largest_partition_share(skew_aware_join(df, lookup_df, "key")) < 0.15


def test_salted_join_handles_mixed_int_and_bigint_keys(as_if_large):
    df = skewed(as_if_large).withColumn("key", F.col("key").cast("int"))
    assert (
        skew_aware_join(df, names(as_if_large), "key", "inner").where("key = 1").count()
        == N_ROWS // 3
    )


def test_small_input_prefilters_large_lookup_with_semi_join(spark):
    session = spark.newSession()
    df = session.range(4990, 5010).toDF("key")
    lookup_df = names(session)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_size_bytes(lookup_df) // 2
    )
    unmatched_df = skew_aware_join(df, lookup_df, "key", "left_anti")
    assert "LeftSemi" in unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(unmatched_df, [(key,) for key in range(5000, 5010)])


def test_fan_out_prevents_broadcast_of_exploded_rows(spark):
    session = spark.newSession()
    df = session.range(100).selectExpr("explode(sequence(id, id + 999)) AS key")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 2 * estimate_size_bytes(df)
    )
    result_df = skew_aware_join(df, names(session), "key", "inner", fan_out=1000)
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.count() == 100 * 1000 - 1


def test_salt_is_independent_of_row_order_within_partitions(spark):
    skewed_df = skewed(spark)
    reordered_df = skewed_df.sortWithinPartitions(F.desc("id"))
    assert_same_rows(
        *(
            df.withColumn("salt", deterministic_salt(df))
            for df in (skewed_df, reordered_df)
        )
    )


def test_clustering_distributes_hot_keys_across_partitions(many_partitions):
    assert largest_partition_share(cluster_by(skewed(many_partitions), ["key"])) < 0.15


def test_row_numbers_are_contiguous_across_partitions(many_partitions):
    numbered_df = add_row_number(skewed(many_partitions), [F.desc("id")], "number")
    assert_same_rows(
        numbered_df.select("id", "number"), [(i, N_ROWS - i) for i in range(N_ROWS)]
    )


def test_duplicate_rows_get_distinct_row_numbers(as_if_large):
    numbered_df = add_row_number(skewed(as_if_large).select("key"), ["key"], "number")
    assert_same_rows(numbered_df.select("number"), [(i + 1,) for i in range(N_ROWS)])
    assert (
        numbered_df.where("key IS NULL").agg(F.max("number")).first()[0] == N_ROWS // 3
    )


@pytest.mark.parametrize(
    ("stored", "first"), [([], 1), ([None], 1), ([1, 3], 4), ([-9], -8)]
)
def test_row_numbers_continue_after_existing_max(spark, stored, first):
    existing_df = create_local_df(
        spark, [{"number": number} for number in stored], "number bigint"
    )
    assert_same_rows(
        add_row_number_after_max(spark.range(2), ["id"], "number", existing_df),
        [(0, first), (1, first + 1)],
    )


def test_row_numbers_restart_in_each_group(as_if_large):
    numbered_df = add_row_number_per_group(
        skewed(as_if_large), ["key"], ["id"], "number"
    )
    expected = [(i, 1 if i % 3 == 2 else i // 3 + 1) for i in range(N_ROWS)]
    assert_same_rows(numbered_df.select("id", "number"), expected)


@pytest.mark.parametrize(
    ("limit", "kept"), [(2, 2), (SMALL_LIMIT + 1,) * 2, (0, 1500), (None, 1500)]
)
def test_top_n_limits(spark, limit, kept):
    df = spark.range(3000).withColumn("key", F.expr("nullif(id % 2, 0)"))
    even_ids_df = top_rows(df.where("key IS NULL"), [F.col("id")], limit)
    assert [row.id for row in even_ids_df.collect()] == list(range(0, 2 * kept, 2))
    ranked_df = top_per_group(df, ["key"], ["id"], limit).select("id", "rank")
    assert_same_rows(ranked_df, [(i, i // 2 + 1) for i in range(2 * kept)])


def test_negative_limit_raises_value_error(spark):
    with pytest.raises(ValueError, match="negative"):
        top_rows(spark.range(3), [F.col("id")], -1)
