"""Test intermediate table materialization and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tocsin.workspace import (
    IterationState,
    collect_with_limit,
    run_concurrently,
    intermediate_scope,
    materialize,
    materialize_with_count,
    get_shared_dir,
)


def folder_of(table):
    return Path(urlparse(table.inputFiles()[0]).path).parent


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, n_rows = materialize_with_count(spark.range(5))
    assert n_rows == df.count() == 5
    assert folder_of(df).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scope_cleans_up_only_tables_created_inside_it(spark):
    unscoped_dir = folder_of(materialize(spark.range(1)))
    with intermediate_scope(spark):
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, lambda: materialize(spark.range(1))),
        ]
        scoped_dirs = list(map(folder_of, scoped_dfs))
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists()
    assert not any(path.exists() for path in scoped_dirs)


def test_iteration_state_is_retained_until_next_state_is_materialized(spark):
    state = IterationState()
    first_df, _ = state.advance(spark.range(3), total=F.sum("id"))
    first_dir = folder_of(first_df)
    with pytest.raises(Exception, match="The step fails"):
        state.advance(
            first_df.where("raise_error('The step fails') IS NULL"), total=F.sum("id")
        )
    second_df, metrics = state.advance(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert (metrics, second_df.count()) == ({"total": 6}, 3)
    assert not first_dir.exists()


def test_cluster_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_jobs_inherit_local_properties_and_propagate_exceptions(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("purpose", "testing")
    assert run_concurrently(
        spark, lambda: spark_context.getLocalProperty("purpose")
    ) == ["testing"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert len(collect_with_limit(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_with_limit(spark.range(3), 2, "rows")
