"""Incrementally scan file versions for secrets, scanning each distinct text once per rule.

Each text (*blob*) is keyed by its SHA-256, and each rule by a hash of its definition. The
*scan cache* is a Parquet directory recording the rule versions each blob was scanned with and
their findings. A run scans the uncached (blob, rule) pairs, appends the results, and joins the
findings back to every row with that blob. Cache rows are self-contained, so partial or duplicate
appends are safe. The cache stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal, create_empty_df
from tocsin.llm.rows import (
    SPANS_SCHEMA,
    pack_rows,
    row_without_text,
    text_or_empty,
    unpack_rows,
)
from tocsin.operators.skew import skew_aware_join, prefilter_by_keys
from tocsin.sources import files
from tocsin.workspace import materialize, materialize_with_count

_SCAN_CACHE_SCHEMA = """
    blob binary,
    rule_versions array<string>,
    findings array<struct<rule_version: string, start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression for one ``kind`` of secret. It must not match the empty string.

    Matches are leftmost and non-overlapping. The full match is reported if its capturing ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def read_scan_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Return one row per ``blob`` scan, with the ``rule_versions`` used and their ``findings``."""
    if not files.exists(spark, cache_dir):
        return create_empty_df(spark, _SCAN_CACHE_SCHEMA)
    return spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(cache_dir)


def scan_secrets(
    df: DataFrame, cache_dir: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Replace ``text`` with ``spans``: the ``kind``, ``start`` and ``end`` of each detected secret.

    Other columns, such as path and commit, pass through unchanged, including nulls and duplicate
    rows. Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by
    start, then by ``rules`` order. Null and empty texts have no spans, and long texts are not
    truncated. Findings for rules no longer in ``rules`` stay in the cache but are not reported.
    Empty input produces empty output, and an existing ``spans`` column is overwritten.
    """
    spark = df.sparkSession
    text = text_or_empty()
    contents_df = pack_rows(df, blob=F.unhex(F.sha2(text, 256)), text=text)
    blob_refs_df = materialize(
        contents_df.select(row_without_text("spans").alias("row"), "blob")
    )
    rule_versions = nested_literal([rule.version for rule in rules], "array<string>")

    blobs_df = blob_refs_df.select("blob").distinct()
    scanned_df = (
        prefilter_by_keys(read_scan_cache(spark, cache_dir), blob_refs_df, ["blob"])
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("done"))
    )
    missing_versions = F.coalesce(F.array_except(rule_versions, "done"), rule_versions)
    uncached_df, n_uncached = materialize_with_count(
        blobs_df.join(scanned_df, "blob", "left")
        .select("blob", missing_versions.alias("rule_versions"))
        .where(F.size("rule_versions") > 0)
    )
    if n_uncached:
        texts_df = (
            prefilter_by_keys(contents_df, uncached_df, ["blob"])
            .select("blob", "text")
            .dropDuplicates(["blob"])
        )
        pending_df = texts_df.join(uncached_df.hint("shuffle_hash"), "blob")
        _scan_blobs(pending_df, rules).write.mode("append").parquet(cache_dir)

    cache_df = prefilter_by_keys(
        read_scan_cache(spark, cache_dir), blob_refs_df, ["blob"]
    )
    spans_df = skew_aware_join(
        blob_refs_df, materialize(_spans_by_blob(cache_df, rules)), "blob"
    )
    return unpack_rows(
        spans_df.withColumn(
            "spans", F.coalesce("spans", nested_literal([], SPANS_SCHEMA))
        ),
        "spans",
    )


def _matches(rule: SecretRule) -> Column:
    """Return each match's ``length`` and ``stride`` (its end offset minus the previous match's)."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def build_match_struct(segment: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("stride"),
            F.length(segment["whole"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        )

    rule_applies = F.array_contains("rule_versions", rule.version) & F.rlike(
        "text", pattern
    )
    return F.when(rule_applies, F.transform(segments, build_match_struct)).otherwise(
        F.array()
    )


def _scan_blobs(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan distinct blobs into cache rows. Spark exposes no match offsets, so strides are summed."""
    matches = F.posexplode_outer(F.concat(*map(_matches, dict.fromkeys(rules))))
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("pos")
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        pending_df.select("blob", "rule_versions", matches)
        .select("blob", "rule_versions", "pos", "col.*")
        .withColumn("end", F.sum("stride").over(cumulative_window))
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def _spans_by_blob(cache_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    active_rules = nested_literal(
        {
            rule.version: {"place": index, "kind": rule.kind}
            for index, rule in enumerate(rules)
        },
        "map<string, struct<place: int, kind: string>>",
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rule.place", "rule.kind", "end"))
    )
    spans = F.transform(
        sorted_findings, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    return (
        cache_df.select("blob", F.inline("findings"))
        .withColumn("rule", F.try_element_at(active_rules, F.col("rule_version")))
        .where("rule IS NOT NULL")
        .groupBy("blob")
        .agg(spans.cast(SPANS_SCHEMA).alias("spans"))
    )
