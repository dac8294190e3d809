"""Storage layer for the star schema warehouse."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators.star import Star
from tocsin.schemas import FACT_EVENTS, STAR_TABLES, Table
from tocsin.sources import files
from tocsin.sources.deliveries import AppendOnlyTables, DeliveryLog
from tocsin.sources.sinks import save_table
from tocsin.sources.tables import (
    read_table,
    repartition_for_parallelism,
    stream_table,
    table_path,
)


class Warehouse(AppendOnlyTables):
    """An append-only warehouse written by load jobs. Stored rows are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        if not self.deliveries.exists() and files.exists(
            spark, table_path(folder, FACT_EVENTS)
        ):
            raise ValueError(
                f"{folder} holds plain tables, which can only be read; "
                "use copy_warehouse to get a warehouse that takes deliveries."
            )

    def __str__(self) -> str:
        return f"{self.folder}: a warehouse of {self.deliveries.count} deliveries"

    def star(self) -> Star:
        """Return the six tables of the star schema."""
        return Star(self.read)

    def added_by(self, prefix: str) -> Star:
        """Return the star schema with facts filtered to delivery names starting with ``prefix``."""
        facts = self.read(FACT_EVENTS, with_delivery=True)
        added_facts = facts.where(facts["delivery"].startswith(prefix)).drop("delivery")
        return self.star().replace({FACT_EVENTS: added_facts})

    def append(
        self, delivery: str, tables: Mapping[Table, DataFrame]
    ) -> dict[str, int]:
        """Append a delivery, writing facts last so even direct file readers see no orphan facts."""
        dimensions = {table: df for table, df in tables.items() if table != FACT_EVENTS}
        row_counts = self.write(delivery, dimensions)
        if FACT_EVENTS in tables:
            row_counts |= self.write(delivery, {FACT_EVENTS: tables[FACT_EVENTS]})
        self.deliveries.complete(delivery)
        return row_counts

    def quarantine(self, feed: str, delivery: str, rejected_df: DataFrame) -> int:
        """Write a delivery's rejected records to the quarantine table and return their count."""
        return save_table(
            rejected_df, files.join(self.quarantine_path(feed), f"delivery={delivery}")
        )

    def quarantine_path(self, feed: str) -> str:
        """Return the path of the Parquet table holding a feed's rejected records."""
        return files.join(self.folder, "quarantine", feed)


class StarSnapshot(Star):
    """A star schema as of the time it was opened, from a ``Warehouse`` or plain Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        store = AppendOnlyTables(spark, folder)
        is_warehouse = store.deliveries.exists()
        super().__init__(
            store.read if is_warehouse else partial(read_table, spark, folder)
        )
        self._source = store

    def with_spread_facts(self) -> Star:
        """Repartition the facts for expensive per-row work; see ``repartition_for_parallelism``."""
        return self.replace(
            {FACT_EVENTS: repartition_for_parallelism(self.facts, "event_id")}
        )

    def write_successor(
        self,
        target_dir: str,
        job_name: str,
        tables: Mapping[Table, DataFrame],
        *job_params: object,
    ) -> Warehouse:
        """Write ``tables``, derived from this snapshot and ``job_params``, as a new warehouse.

        Jobs that modify stored rows use this to leave their source unchanged. The new warehouse
        inherits this snapshot's deliveries, so it will not load them again. Rerunning a completed
        job is a no-op, or raises if its input has changed.
        """
        spark = self._source.spark
        source_log = self._source.deliveries
        inherited = {
            name: source_log.inputs(name)
            for name in sorted(source_log.repeatable_names())
        }
        delivery = f"{job_name}-after-{len(inherited)}"
        target = Warehouse(spark, target_dir)
        unexpected_deliveries = target.deliveries.names - {delivery, *inherited}
        if unexpected_deliveries or files.is_same_path(
            spark, self._source.folder, target_dir
        ):
            raise ValueError(
                f"{target_dir} already holds a warehouse; name a new folder."
            )
        plain_table_paths = (
            ()
            if source_log.exists()
            else (table_path(self._source.folder, name) for name in tables)
        )
        sizes = [files.size(spark, path) for path in plain_table_paths]
        target.deliveries.claim(
            delivery, {job_name: files.short_digest(inherited, sizes, job_params)}
        )
        if delivery not in target.deliveries:
            for source_delivery in inherited.keys() - target.deliveries.names:
                target.deliveries.claim(source_delivery, inherited[source_delivery])
                target.deliveries.complete(source_delivery)
            target.append(delivery, tables)
        return target


def open_star(spark: SparkSession, data_dir: str) -> StarSnapshot:
    """Open the star schema in a data directory for reading."""
    return StarSnapshot(spark, data_dir)


def stream_new_facts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the given columns of newly added facts. Pass each batch to ``load_batch_star``.

    For a ``Warehouse``, this streams the delivery log instead, to exclude uncommitted files.
    """
    delivery_log = DeliveryLog(spark, data_dir)
    if delivery_log.exists():
        return delivery_log.follow(files_per_batch)
    return stream_table(
        spark, data_dir, FACT_EVENTS.with_only(columns), files_per_batch
    )


def load_batch_star(batch_df: DataFrame, data_dir: str) -> Star:
    """Load the current dimensions with only the facts from one ``stream_new_facts`` batch."""
    spark, facts = batch_df.sparkSession, batch_df
    if batch_df.columns == ["delivery"]:
        all_facts = AppendOnlyTables(spark, data_dir).read(
            FACT_EVENTS, with_delivery=True
        )
        facts = all_facts.where(
            all_facts["delivery"].isin([row.delivery for row in batch_df.collect()])
        )
    return open_star(spark, data_dir).replace({FACT_EVENTS: facts})


def copy_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str, only: Sequence[str] = ()
) -> Warehouse:
    """Copy plain tables, or consolidate a warehouse's deliveries, into a new warehouse.

    ``only`` limits the copy to the named tables. By default, all six are copied.
    """
    source = open_star(spark, source_dir)
    tables = {
        table: source[table] for table in STAR_TABLES if not only or table.name in only
    }
    return source.write_successor(target_dir, "copy", tables)


def open_or_copy_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str, only: Sequence[str] = ()
) -> Warehouse:
    """Open the warehouse in ``target_dir``, initializing it from the source if it is new."""
    target = Warehouse(spark, target_dir)
    if target.deliveries.names - DeliveryLog(spark, source_dir).names:
        return target
    return copy_warehouse(spark, source_dir, target_dir, only)
