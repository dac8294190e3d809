"""Deduplicate lines across documents, using an LSM-style index of sorted runs of line hashes.

A line's *key* is the line with surrounding whitespace trimmed and A-Z lowercased. A *run* is a
bucketed directory sorted by key hash, storing the largest ids of the documents containing each key.
Each batch is merge-anti-joined against the runs, without shuffling them, and the remaining entries
become a level 0 run. Whenever a level is full, its runs are compacted into one run of the next
level, so the number of runs to join grows logarithmically with the number of batches.

Only as many ids are stored as the threshold requires. Even a very frequent line therefore takes
one small row, and a batch that is added twice counts once.
"""

import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.llm.buckets import read_buckets, get_shuffle_partitions, write_buckets
from tocsin.llm.rows import (
    pack_rows,
    sha256_digest,
    document_key,
    deterministic_uniform,
    text_or_empty,
    unpack_rows,
)
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.sources import files
from tocsin.workspace import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RUN_SCHEMA = "hash binary, holders array<bigint>"
_COMMIT_MARKERS = "_complete"


class IndexRun(NamedTuple):
    """A sorted run covering batches ``first`` to ``last``. Its fields form its directory name."""

    level: int
    first: int
    last: int
    n_buckets: int
    attempt: int

    @property
    def name(self) -> str:
        return "-".join(map(str, ("run", *self)))


def _line_key(line: Column) -> Column:
    # On ASCII, lower() is equivalent to translate() and many times faster.
    is_ascii = F.octet_length(line) == F.length(line)
    translated = F.translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return F.when(is_ascii, F.lower(line)).otherwise(translated)


@dataclass(frozen=True)
class LineIndex:
    """A line hash index in ``folder``. Requires one writer at a time and unchanged thresholds.

    A key is a *duplicate* if it has at least ``min_length`` code points and occurs under at least
    ``min_docs`` distinct ids. A level is compacted once it has ``fan_out`` runs.
    """

    spark: SparkSession
    folder: str
    min_length: int = 20
    min_docs: int = 3
    fan_out: int = 3

    def __post_init__(self) -> None:
        if self.min_docs < 1 or self.fan_out < 2:
            raise ValueError("min_docs must be at least 1, and fan_out at least 2.")

    def deduplicate(self, docs: DataFrame, n_batches: int = 1) -> DataFrame:
        """Add ``docs`` to the index in ``n_batches`` batches and remove their duplicate lines.

        Lines with a duplicate key are retained only in the largest ``doc_id`` containing it, among
        these and all previously indexed documents. ``text`` becomes the remaining lines, joined by
        newlines, and ``n_lines`` and ``n_dropped`` are added. Null or empty text counts as one
        empty line and is unchanged; long text is not truncated. Rows that share an id count as one
        document, but each row's text is cleaned separately. A row with a null id is not indexed and
        retains no duplicate lines. Empty input gives empty output. Other columns pass through
        unless an output column replaces them.
        """
        lines = materialize(self._hashed_lines(docs))
        batch = F.floor(deterministic_uniform("doc_id") * n_batches)
        for batch_index in range(n_batches):
            self._add(lines.where(batch == batch_index))

        duplicates = materialize(
            self._merged(self.runs())
            .where(F.size("holders") >= self.min_docs)
            .select("hash", F.col("holders")[0].alias("keeper"))
        )
        dropped_lines = materialize(
            skew_aware_join(lines, duplicates, "hash", "inner")
            .where("NOT doc_id <=> keeper")
            .groupBy("document")
            .agg(F.collect_set("line_no").alias("dropped"))
        )
        keyed = pack_rows(docs, document=document_key())
        return _remove_dropped_lines(
            skew_aware_join(
                keyed, dropped_lines, "document", hot=HotKeys(lines, ["document"])
            )
        )

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not yet superseded by compaction, oldest first."""
        live: list[IndexRun] = []
        for run in sorted(
            self._complete_runs(), key=lambda run: (run.first, -run.level)
        ):
            if not live or run.first > live[-1].last:
                live.append(run)
        return live

    def merged_folders(self) -> list[str]:
        """Return the directories of superseded runs. They are never read and can be expired."""
        return [
            self._path(run)
            for run in sorted(set(self._complete_runs()) - set(self.runs()))
        ]

    def read(self, run: IndexRun) -> DataFrame:
        """Read a run: each ``hash`` with its largest document ids (``holders``), descending."""
        return read_buckets(
            self.spark, self._path(run), _RUN_SCHEMA, "hash", run.n_buckets
        )

    def _path(self, run: IndexRun) -> str:
        return files.join(self.folder, run.name)

    def _complete_runs(self) -> list[IndexRun]:
        names = files.list_names(self.spark, files.join(self.folder, _COMMIT_MARKERS))
        return [
            IndexRun(*map(int, name.split("-")[1:]))
            for name in names
            if name.startswith("run-")
        ]

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        lines = F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line")
        return (
            docs.select(
                document_key().alias("document"), F.col("doc_id").cast("bigint"), "text"
            )
            .select("document", "doc_id", lines)
            .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
            .where(F.length("line") >= self.min_length)
            .withColumn("hash", sha256_digest(_line_key(F.col("line"))))
            .drop("line")
        )

    def _largest_holders(self, lines: DataFrame) -> DataFrame:
        """Collect the ``min_docs`` largest document ids for each hash.

        Spark also applies the rank limit before the shuffle, which reduces skew from hot keys.
        """
        doc_id_window = Window.partitionBy("hash").orderBy(F.desc("doc_id"))
        return (
            lines.select("hash", "doc_id")
            .where("doc_id IS NOT NULL")
            .withColumn("place", F.dense_rank().over(doc_id_window))
            .where(F.col("place") <= self.min_docs)
            .groupBy("hash")
            .agg(F.sort_array(F.collect_set("doc_id"), asc=False).alias("holders"))
        )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        """Merge the runs into one row per hash.

        Uses joins instead of a grouped union: Spark 4.1 treats a union of bucketed scans as already
        partitioned but then reads them without bucketing, which splits groups across partitions.
        """
        all_ids = F.array_union(
            *(F.coalesce(name, F.array()) for name in ("holders", "others"))
        )
        top_ids = F.slice(F.sort_array(all_ids, asc=False), 1, self.min_docs).alias(
            "holders"
        )

        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            older = older.toDF("hash", "others").hint("merge")
            return newer.join(older, "hash", "full").select("hash", top_ids)

        return reduce(merge, map(self.read, reversed(runs)))

    def _add(self, lines: DataFrame) -> None:
        runs = self.runs()
        # An entry is redundant if a run has all its ids, or has enough ids and one at least as large.
        is_superseded = (F.size("known") >= self.min_docs) & F.expr(
            "known[0] >= holders[0]"
        )
        is_subset = F.size(F.array_except("holders", "known")) == 0
        is_redundant = (F.col("hash") == F.col("known_hash")) & (
            is_superseded | is_subset
        )
        entries = self._largest_holders(lines)
        for run in runs:
            existing = self.read(run).toDF("known_hash", "known")
            entries = entries.join(existing.hint("merge"), is_redundant, "left_anti")
        batch_id = runs[-1].last + 1 if runs else 0
        runs.append(self._write(entries, 0, batch_id, batch_id))

        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self.fan_out
        ):
            compacted = self._write(
                self._merged(level_runs),
                level_runs[0].level + 1,
                level_runs[0].first,
                batch_id,
            )
            runs[-len(level_runs) :] = [compacted]

    def _write(self, entries: DataFrame, level: int, first: int, last: int) -> IndexRun:
        run = IndexRun(
            level,
            first,
            last,
            get_shuffle_partitions(self.spark),
            uuid.uuid4().time_low,
        )
        bucketed = entries.repartition(run.n_buckets, "hash")
        write_buckets(bucketed, self._path(run), "hash", run.n_buckets)
        files.publish_text(
            self.spark,
            files.join(self.folder, _COMMIT_MARKERS, run.name),
            "",
            self.folder,
        )
        return run


def _remove_dropped_lines(docs: DataFrame) -> DataFrame:
    """Remove the lines whose indices are in ``dropped`` and unpack the document rows."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    output_cols = {
        "text": F.when(F.isnull("dropped"), F.col("row.text").cast("string")).otherwise(
            cleaned_text
        ),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    with_lines = docs.withColumn("lines", F.split(text_or_empty("row.text"), "\n"))
    return unpack_rows(with_lines.withColumns(output_cols), *output_cols)
