"""Mix sources to target weights by upsampling and downsampling their documents.

One pass counts the words in each source. The targets and sampling rates are computed from that
table alone, and a second pass assigns each document its copy count. The texts are not shuffled
unless there are too many sources to broadcast, in which case a skewed source key is salted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.llm.rows import pack_rows, deterministic_uniform, text_or_empty, unpack_rows
from tocsin.operators.numbering import add_row_number
from tocsin.operators.skew import skew_aware_join
from tocsin.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _add_size_and_sampling_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    return pack_rows(
        docs,
        source=F.col("source").cast("string"),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint"),
        lot=deterministic_uniform("doc_id", "source", "text", seed=seed),
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: weight for name, weight in weights.items() if name is not None
        }
        lookup = F.try_element_at(
            nested_literal(named_weights, "map<string, double>"), F.col("source")
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(lookup)
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = add_row_number(sources, [F.asc_nulls_last("source")], "place")
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", nested_literal(list(weights), "array<double>")[weight_index]
    )


def _target_word_count(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate by water-filling: raise words per unit weight until no more sources hit their cap."""
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("weight") * words_per_weight < max_words
        n_uncapped, uncapped_weight, remaining_words = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_uncapped, 0).otherwise(F.col("source_size")))
            * float(max_epochs),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            return F.least(F.col("weight") * words_per_weight, max_words)
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_uncapped = n_uncapped


def compute_source_rates(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_epochs: float = 4.0
) -> DataFrame:
    """Return the word count (``source_size``), ``target`` and sampling ``rate`` per ``source``.

    ``budget`` times the total word count is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. ``weights``
    is either a mapping from source name to weight, defaulting to 0, or a sequence assigned
    cyclically to the sources in code point order. Null is a separate source and sorts last.
    A source with no words has rate 0.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, budget or epochs."
        )
    sizes = materialize(
        _add_size_and_sampling_key(docs)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
    )
    sources = _add_source_weights(sizes, weights)
    target = _target_word_count(sources, budget, max_epochs)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _add_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    base_copies = F.floor("rate")
    extra_copy = (F.col("lot") < F.col("rate") - base_copies).cast("bigint")
    with_rates = skew_aware_join(
        _add_size_and_sampling_key(docs, seed), rates, "source", null_safe=True
    )
    return with_rates.withColumn(
        "n_copies", F.coalesce(base_copies + extra_copy, F.lit(0))
    )


def allocate_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's word count (``size``), ``source_size``, ``target`` and ``n_copies``.

    The copy count is the integer part of the source's rate, plus one with probability equal to the
    fractional part. Sampling uses a hash of ``seed``, ``doc_id``, ``source`` and ``text``, any of
    which may be null, so it is deterministic across reruns, retries and duplicate rows. Null or
    blank text has size 0, long text is not truncated, and a source missing from ``rates`` gets no
    copies. Empty input gives empty output. Other columns pass through unless an output column
    replaces them.
    """
    return unpack_rows(
        _add_copy_counts(docs, rates, seed), "size", "source_size", "target", "n_copies"
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row, unchanged, ``n_copies`` times as computed by ``allocate_copies``."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("n_copies").cast("int")))
    return unpack_rows(_add_copy_counts(docs, rates, seed).select("row", copies))
