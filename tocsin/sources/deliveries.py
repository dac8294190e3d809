"""Append-only Parquet tables with exactly-once writes per delivery.

A *delivery* is a named unit of ingestion: a file, a feed or a micro-batch. Its rows are written
first and a commit marker last, and readers ignore uncommitted data. A job that fails midway
therefore exposes no partial results, and a rerun overwrites the same directories. Each directory
supports only one writer at a time.

Streams add deliveries indefinitely, so commit markers are periodically consolidated into a small
log checkpoint, a *roll-up*. Readers load the latest roll-up and list only the markers added since.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tocsin.functions.literals import create_empty_df, is_known_empty
from tocsin.schemas import STRING, Table
from tocsin.sources import files
from tocsin.sources.sinks import save_table
from tocsin.sources.tables import file_stream_reader, table_path
from tocsin.workspace import map_concurrently

# Streams roll up after this many deliveries. Spark lists up to 32 paths without launching a job.
ROLL_UP_EVERY = 24
SMALL_DELIVERY_BYTES = 64 << 20

_BATCH_SEPARATOR = ".batch-"
_COMPACTED_PREFIX = "merged/"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a delivery while this one is being prepared."""


class ChangedInputError(ValueError):
    """Raised when an input differs from the one already loaded under the same name."""


def batch_delivery_name(stream_name: str, batch_id: int) -> str:
    """Return the delivery name for a stream's micro-batch."""
    return f"{stream_name}{_BATCH_SEPARATOR}{batch_id:010d}"


def step_delivery_name(batch_name: str, upper_bound: int) -> str:
    """Return the delivery name for a micro-batch's rows up to a 64-bit ``upper_bound``."""
    return f"{batch_name}.{upper_bound + (1 << 63):020d}"


def _stream_prefix(delivery: str) -> str:
    return "".join(delivery.partition(_BATCH_SEPARATOR)[:2])


def _delivery_sort_key(delivery: str) -> str:
    """Return a sort key for a stream's deliveries that places a micro-batch after its steps."""
    return delivery + "~"


class DeliveryLog:
    """Commit log of a directory's deliveries, as of the time it was opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._all_markers = files.join(folder, "_deliveries")
        self._roll_ups = files.join(folder, "_roll-ups")
        self._open()

    def _open(self) -> None:
        self.n_roll_ups = files.count_files(self._spark, self._roll_ups)
        self._markers, checkpoint = self._all_markers, {
            "count": 0,
            "names": [],
            "contents": {},
        }
        if self.n_roll_ups:
            self._markers = files.join(self._all_markers, f"since+{self.n_roll_ups}")
            checkpoint = self._read(files.join(self._roll_ups, str(self.n_roll_ups)))
        self._latest = {_stream_prefix(name): name for name in checkpoint["names"]}
        self.contents = checkpoint["contents"]
        self.recent = set(files.list_names(self._spark, self._markers))
        self.count = checkpoint["count"] + len(self.recent)

    def __contains__(self, delivery: str) -> bool:
        latest = self._latest.get(_stream_prefix(_validate_delivery_name(delivery)))
        return delivery in self.recent or (
            latest is not None
            and _delivery_sort_key(delivery) <= _delivery_sort_key(latest)
        )

    @property
    def names(self) -> set[str]:
        """Committed delivery names, listing only the latest of each stream's rolled-up batches."""
        return self.recent.union(self._latest.values())

    def repeatable_names(self) -> set[str]:
        """Return the deliveries that may be replayed. A stream replays only its latest batch."""
        return set(
            {
                _stream_prefix(name): name
                for name in sorted(self.names, key=_delivery_sort_key)
            }.values()
        )

    def exists(self) -> bool:
        """Return whether any delivery has been started in this directory."""
        return self.count > 0 or files.exists(self._spark, self._all_markers)

    def begin(self, delivery: str) -> None:
        """Check that the delivery is new, before any of its rows are written."""
        self._check_unchanged()
        if delivery in self:
            raise ValueError(f"The delivery {delivery!r} is already loaded.")
        files.make_dirs(self._spark, self._markers)

    def complete(self, delivery: str) -> None:
        """Commit a delivery, making it visible to readers."""
        self._check_unchanged()
        marker_path = files.join(self._markers, _validate_delivery_name(delivery))
        files.publish_text(self._spark, marker_path, delivery, self._folder)
        self.recent.add(delivery)
        self.count += 1

    def roll_up(self, contents: Mapping[str, Any]) -> None:
        """Checkpoint all commit markers so far, along with the caller's ``contents`` metadata."""
        self._check_unchanged()
        names = sorted(self.repeatable_names())
        text = json.dumps({"count": self.count, "names": names, "contents": contents})
        path = files.join(self._roll_ups, str(self.n_roll_ups + 1))
        files.publish_text(self._spark, path, text, self._folder)
        self._open()

    def follow(self, deliveries_per_batch: int | None = None) -> DataFrame:
        """Stream one row per committed delivery, with its name in the ``delivery`` column."""
        return (
            file_stream_reader(self._spark, deliveries_per_batch)
            .text(self._all_markers)
            .toDF("delivery")
        )

    def inputs(self, delivery: str) -> dict[str, str]:
        """Return the input fingerprints that ``claim`` recorded for a delivery, if any."""
        path = self._inputs_path(delivery)
        return self._read(path) if files.exists(self._spark, path) else {}

    def claim(self, delivery: str, fingerprints: Mapping[str, str]) -> None:
        """Record a delivery's input fingerprints, or raise if it was loaded from other inputs."""
        if delivery not in self:
            files.write_text(
                self._spark, self._inputs_path(delivery), json.dumps(fingerprints)
            )
        elif sorted((self.inputs(delivery) or fingerprints).values()) != sorted(
            fingerprints.values()
        ):
            raise ChangedInputError(
                f"{self._folder} already holds a delivery {delivery!r}, made from other input."
            )

    def unseen(self, fingerprints: Mapping[str, str]) -> dict[str, str]:
        """Return the fingerprints of files not yet loaded. Raise if a loaded file has changed."""
        loaded = {
            path: digest
            for name in self.names
            for path, digest in self.inputs(name).items()
        }
        changed = [
            path
            for path, digest in fingerprints.items()
            if loaded.get(path, digest) != digest
        ]
        if changed:
            raise ChangedInputError(
                f"These files changed after they were loaded: {changed}"
            )
        return {
            path: digest for path, digest in fingerprints.items() if path not in loaded
        }

    def _inputs_path(self, delivery: str) -> str:
        return files.join(self._folder, "_inputs", _validate_delivery_name(delivery))

    def _read(self, path: str) -> Any:
        return json.loads(files.read_text(self._spark, path))

    def _check_unchanged(self) -> None:
        counts = [
            files.count_files(self._spark, path)
            for path in (self._roll_ups, self._markers)
        ]
        if counts != [self.n_roll_ups, len(self.recent)]:
            raise ConcurrentWriteError(
                f"Another job wrote to {self._folder}; run this one again."
            )


def _validate_delivery_name(delivery: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", delivery):
        raise ValueError(
            f"{delivery!r} is no delivery name: use letters, digits and . _ -"
        )
    return delivery


def _is_compacted(part: str) -> bool:
    return part.startswith(_COMPACTED_PREFIX)


class AppendOnlyTables:
    """Tables that share a commit log, with one ``delivery=<name>`` partition per delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.deliveries = DeliveryLog(spark, folder)

    def read(self, table: Table, with_delivery: bool = False) -> DataFrame:
        """Read all committed rows, optionally including the ``delivery`` column."""
        df = reduce(DataFrame.union, self.scans(table).values())
        return df if with_delivery else df.drop("delivery")

    def scans(self, table: Table) -> dict[bool, DataFrame]:
        """Return scans with the ``delivery`` column, keyed by whether the data is compacted."""
        parts = [
            part
            for part, sizes in self.deliveries.contents.items()
            if table.name in sizes
        ]
        recent = sorted(self.deliveries.recent)
        parts += [
            name for name in recent if files.exists(self.spark, self._path(table, name))
        ]
        return self._scans(table, parts)

    def write(self, delivery: str, tables: Mapping[Table, DataFrame]) -> dict[str, int]:
        """Write some of a delivery's tables without committing, and return their row counts."""
        self.deliveries.begin(delivery)

        def write_partition(table: Table) -> int:
            partition_path = self._path(table, delivery)
            df = tables[table].select(table.columns)
            # Most batches add no rows to most dimensions, so avoid creating empty partitions.
            if is_known_empty(df) and not files.exists(self.spark, partition_path):
                return 0
            return save_table(df, partition_path)

        row_counts = map_concurrently(self.spark, write_partition, tables)
        return {table.name: count for table, count in row_counts.items()}

    def append(
        self, delivery: str, tables: Mapping[Table, DataFrame]
    ) -> dict[str, int]:
        """Write and commit a delivery, and return the number of rows added per table."""
        row_counts = self.write(delivery, tables)
        self.deliveries.complete(delivery)
        return row_counts

    def compact(
        self,
        tables: Sequence[Table],
        small_bytes: int = SMALL_DELIVERY_BYTES,
        exclude: Sequence[str] = (),
    ) -> int:
        """Compact deliveries of up to ``small_bytes``, sorting by key, and return their count.

        ``tables`` must list every table in the directory. An earlier compaction counts as one
        delivery. The final roll-up commits the new files; the old ones remain for active readers.
        """
        sizes = self.deliveries.contents | {
            name: self._sizes(tables, name) for name in self.deliveries.recent
        }
        small_parts = {
            part
            for part, table_sizes in sizes.items()
            if sum(table_sizes.values()) <= small_bytes
        }
        small_parts -= set(exclude)
        if len(small_parts) < 2 and all(map(_is_compacted, small_parts)):
            return 0
        compacted_part = f"{_COMPACTED_PREFIX}{self.deliveries.n_roll_ups + 1}"

        def compact_table(table: Table) -> None:
            parts = [part for part in small_parts if table.name in sizes[part]]
            df = reduce(DataFrame.union, self._scans(table, parts).values())
            sort_key = "event_id" if "event_id" in table.columns else table.key
            save_table(df.orderBy(sort_key), self._path(table, compacted_part))

        tables_to_compact = [
            table
            for table in tables
            if any(table.name in sizes[part] for part in small_parts)
        ]
        map_concurrently(self.spark, compact_table, tables_to_compact)
        retained_parts = {
            part: table_sizes
            for part, table_sizes in sizes.items()
            if part not in small_parts
        }
        self.deliveries.roll_up(
            retained_parts
            | {compacted_part: self._sizes(tables_to_compact, compacted_part)}
        )
        return len(small_parts)

    def compact_if_due(self, tables: Sequence[Table]) -> None:
        """Run ``compact`` once enough deliveries accumulate, to keep per-batch cost constant."""
        if len(self.deliveries.recent) >= ROLL_UP_EVERY:
            self.compact(tables)

    def _scans(self, table: Table, parts: Sequence[str]) -> dict[bool, DataFrame]:
        schema = StructType([*table.schema, StructField("delivery", STRING)])
        compacted_paths = [
            self._path(table, part) for part in parts if _is_compacted(part)
        ]
        partition_paths = [
            self._path(table, part) for part in parts if not _is_compacted(part)
        ]
        scans = (
            {True: self.spark.read.schema(schema).parquet(*compacted_paths)}
            if compacted_paths
            else {}
        )
        if partition_paths:
            reader = self.spark.read.option("basePath", table_path(self.folder, table))
            scans[False] = reader.schema(schema).parquet(*partition_paths)
        return scans or {False: create_empty_df(self.spark, schema)}

    def _path(self, table: Table, part: str) -> str:
        if _is_compacted(part):
            return table_path(files.join(self.folder, part), table)
        return files.join(table_path(self.folder, table), f"delivery={part}")

    def _sizes(self, tables: Sequence[Table], part: str) -> dict[str, int]:
        sizes = {
            table.name: files.size(self.spark, self._path(table, part))
            for table in tables
        }
        return {name: size for name, size in sizes.items() if size}
