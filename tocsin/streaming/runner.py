"""Run ``foreachBatch`` streams, giving each micro-batch a delivery name as its idempotency key."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.operators.skew import skew_aware_join
from tocsin.sources import files
from tocsin.sources.deliveries import batch_delivery_name, step_delivery_name
from tocsin.workspace import intermediate_scope, materialize, materialize_with_metrics

POLL_SECONDS = 120


def checkpoint_path(folder: str, stream_name: str) -> str:
    """Return a stream's checkpoint location, which is next to its output tables."""
    return files.join(folder, "_checkpoints", stream_name)


def start_foreach_batch(
    df: DataFrame,
    checkpoint_dir: str,
    stream_name: str,
    handler: Callable[[DataFrame, str], object],
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its delivery name.

    Spark replays an interrupted batch under the same name, so a sink that commits each name only
    once gets exactly-once semantics. The name includes the checkpoint's query ID, so batch 0 of a
    new checkpoint does not collide with batch 0 of an old one. If ``poll_seconds`` is set, the query
    triggers at that interval until stopped; otherwise it processes all available input and stops.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with intermediate_scope(spark):
            handler(
                batch_df, batch_delivery_name(f"{stream_name}-{query_id}", batch_id)
            )

    writer = df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=checkpoint_dir)


def run_foreach_batch(
    df: DataFrame,
    folder: str,
    stream_name: str,
    handler: Callable[[DataFrame, str], object],
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``start_foreach_batch`` with a checkpoint under ``folder`` and await termination."""
    checkpoint_dir = checkpoint_path(folder, stream_name)
    query = start_foreach_batch(
        df, checkpoint_dir, stream_name, handler, poll_seconds, output_mode
    )
    query.awaitTermination()


def split_batch_by_fetch_id(
    pages_df: DataFrame, delivery: str, files_per_step: int | None
) -> Iterator[tuple[DataFrame, str]]:
    """Split a micro-batch into ascending ``fetch_id`` ranges, each with its own delivery name.

    Spark orders files by modification time, which may differ from fetch order. A new range starts
    at the minimum ``fetch_id`` of every ``files_per_step``-th ``file``.
    """
    if files_per_step:
        batch_df = pages_df = materialize(pages_df)
        min_ids = sorted(
            min_id for _, min_id in pages_df.groupBy("file").min("fetch_id").collect()
        )
        for bound in min_ids[files_per_step::files_per_step]:
            yield pages_df.where(F.col("fetch_id") < bound), step_delivery_name(
                delivery, bound
            )
            pages_df = batch_df.where(F.col("fetch_id") >= bound)
    yield pages_df, delivery


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``existing_df``.

    ``df`` is assumed to be unique on ``join_keys``. The scan of ``existing_df`` is limited to the
    ``event_id`` range of ``df``.
    """
    df, bounds = materialize_with_metrics(
        df, lowest=F.min("event_id"), highest=F.max("event_id")
    )
    pruned_df = existing_df.where(
        F.col("event_id").between(bounds["lowest"], bounds["highest"])
    ).select(*join_keys)
    return skew_aware_join(df, pruned_df, join_keys, "left_anti", balanced=True)
