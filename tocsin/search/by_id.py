"""Look up events in a copy of the fact table clustered by event id."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.literals import create_local_df
from tocsin.operators.skew import skew_aware_join
from tocsin.plans.layout import cluster_by
from tocsin.schemas import FACT_EVENTS, INCIDENTS_RAW
from tocsin.sources.sinks import save_table
from tocsin.sources.tables import read_table
from tocsin.sources.warehouse import Warehouse, open_star
from tocsin.workspace import generate_unique_path, materialize, resolve_output_path

log = logging.getLogger(__name__)


def open_id_store(spark: SparkSession, data_dir: str, store_dir: str) -> Warehouse:
    """Open the warehouse in ``store_dir``, creating it from ``data_dir`` if needed.

    A new store is a successor warehouse with facts clustered by id. It accepts deliveries like any
    other warehouse, and their Bloom filters keep lookups fast without re-sorting.
    """
    store = Warehouse(spark, store_dir)
    source = open_star(spark, data_dir)
    if store.read(FACT_EVENTS).inputFiles():
        return store
    tables = source.tables() | {FACT_EVENTS: cluster_by(source.facts, ["event_id"])}
    return source.write_successor(store_dir, "by-id", tables)


def lookup_events_by_id(
    spark: SparkSession,
    data_dir: str,
    event_ids: Sequence[int] | int | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return all fact rows for ``event_ids``, which defaults to the ids in the main feed.

    ``n_rows`` is the number of rows per id. Ids with no match are written to ``absent_ids``.
    """
    store = open_id_store(
        spark, data_dir, store_dir or generate_unique_path(spark, "warehouse")
    )
    facts = store.read(FACT_EVENTS)
    if event_ids is None:
        feed_ids = read_table(spark, data_dir, INCIDENTS_RAW).selectExpr(
            "eventid AS event_id"
        )
        requested_ids = materialize(feed_ids.dropna().distinct())
        matched_facts = materialize(
            skew_aware_join(facts, requested_ids, "event_id", "left_semi")
        )
    else:
        unique_ids = {event_ids} if isinstance(event_ids, int) else set(event_ids)
        requested_ids = create_local_df(
            spark, [{"event_id": key} for key in unique_ids], "event_id bigint"
        )
        matched_facts = materialize(facts.where(F.col("event_id").isin(unique_ids)))
    counts = matched_facts.groupBy("event_id").agg(F.count("*").alias("n_rows"))
    missing_ids = requested_ids.join(counts, "event_id", "left_anti")
    log.info(
        "%d ids not found",
        save_table(missing_ids, resolve_output_path(spark, output_dir, "absent_ids")),
    )
    return skew_aware_join(matched_facts, counts, "event_id")
