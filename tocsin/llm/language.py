"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions and
are stored as one table with a bit per language in every slot, so the AND of an n-gram's slots gives
all languages that contain it. A text is assigned the language with the most hits over its n-grams,
after correcting for the filter's false positive rate.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.llm.rows import pack_rows, deterministic_uniform, unpack_rows
from tocsin.llm.texts import (
    ROLLING_HASH_MULTIPLIER,
    apply_text_udf,
    iter_text_slices,
    split_words,
)
from tocsin.workspace import collect_with_limit, intermediate_scope, materialize

UNDETERMINED = "und"

# More distinct labels than ISO 639-3 has codes means that the column does not hold languages.
_MAX_LANGUAGES = 8000
_SLOTS_PER_NGRAM = 12
# The filters' hash functions, as odd 64-bit multipliers.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _hash_ngrams(
    words: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every character n-gram and the index of the word it came from.

    Letters are lowercased and all other characters are separators. An n-gram may begin or end with
    a separator, but must contain a letter and no interior separator.
    """
    joined = " " + " ".join(words.to_numpy(zero_copy_only=False)) + " " * max(orders)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lowercase_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    codes = lowercase_table[code_points]
    is_letter = codes > 0
    char_to_word = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )

    hashes, word_indices = [], []
    for order in orders:
        letter_masks = [
            is_letter[offset : offset + len(char_to_word)] for offset in range(order)
        ]
        starts = np.flatnonzero(
            np.all([*letter_masks[1:-1], np.any(letter_masks, axis=0)], axis=0)
        )
        characters = (codes[starts + offset] for offset in range(order))
        hashes.append(
            reduce(
                lambda acc, code: (acc + code) * ROLLING_HASH_MULTIPLIER,
                characters,
                order,
            )
        )
        word_indices.append(char_to_word[starts])
    return np.concatenate(hashes), np.concatenate(word_indices)


def _compute_slot_indices(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - n_slots.bit_length())
    mixed = hashes ^ (hashes >> np.uint64(32))
    return [
        ((mixed * multiplier) >> shift).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit i of each row of ``masks`` belongs to ``languages[i]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, profiles: Mapping[str, np.ndarray], orders: Sequence[int]
    ) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        languages = sorted(profiles)
        max_profile_size = max(map(len, profiles.values()), default=1)
        n_slots = 1 << (max_profile_size * _SLOTS_PER_NGRAM).bit_length()
        masks = np.zeros((n_slots, (len(languages) + 7) // 8), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for i, language in enumerate(languages):
            slots = np.unique(_compute_slot_indices(profiles[language], n_slots))
            masks[slots, i // 8] |= 1 << i % 8
            fill_ratios[i] = len(slots) / n_slots
        return cls(languages, orders, masks, fill_ratios ** len(_HASH_MULTIPLIERS))

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and ``score`` of each text."""
        words = split_words(texts)
        hashes, word_indices = _hash_ngrams(words.distinct, self.orders)
        slot_masks = (
            self.masks.take(slots, axis=0)
            for slots in _compute_slot_indices(hashes, len(self.masks))
        )
        membership = reduce(np.bitwise_and, slot_masks)

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return words.totals(np.bincount(indices, minlength=len(words.distinct)))

        ngram_counts = count_per_text(word_indices)
        best_indices = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for i, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_text(
                word_indices[membership[:, i // 8] & (1 << i % 8) > 0]
            )
            scores = (hits / np.maximum(ngram_counts, 1) - fp_rate) / (1 - fp_rate)
            is_better = (scores > best_scores) & (ngram_counts > 0)
            best_indices[is_better], best_scores[is_better] = i, scores[is_better]
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, best_scores.clip(0, 1)], ["lang_pred", "score"]
        )


def _count_ngrams(orders: Sequence[int], batches: Iterator[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(texts)
                hashes, word_indices = _hash_ngrams(words.distinct, orders)
                unique_hashes, inverse = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                counts = np.bincount(
                    inverse, np.bincount(words.index)[word_indices]
                ).astype(np.int64)
                labels = pa.repeat(language, len(unique_hashes))
                yield pa.record_batch(
                    {"lang": labels, "gram": unique_hashes, "n": counts}
                )


def fit_language_filters(
    labelled: DataFrame,
    *,
    texts_per_language: int = 5000,
    profile_size: int = 20_000,
    min_ratio: float = 0.25,
    orders: Sequence[int] = (1, 2, 4),
) -> LanguageFilters:
    """Fit the filters on rows with a ``text`` and its ``lang`` label.

    Each language is trained on a hash-based sample of up to about ``texts_per_language`` full
    texts. Its filter stores its ``profile_size`` most frequent n-grams among those whose relative
    frequency is at least ``min_ratio`` times that in any other language, which excludes quotations
    and foreign boilerplate. Rows with a null in either column are skipped; duplicates count once.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    rows = rows.where("lang IS NOT NULL")

    def lookup_by_language(totals: DataFrame):
        values = dict(collect_with_limit(totals, _MAX_LANGUAGES, "languages"))
        return nested_literal(values, "map<string, bigint>")[F.col("lang")]

    n_texts = lookup_by_language(rows.groupBy("lang").count())
    sample = rows.where(
        deterministic_uniform("text") * n_texts < texts_per_language
    ).distinct()
    with intermediate_scope(rows.sparkSession):
        counts = materialize(
            sample.mapInArrow(
                partial(_count_ngrams, orders), "lang string, gram bigint, n bigint"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        top_ngrams = (
            counts.withColumn(
                "share",
                F.col("n") / lookup_by_language(counts.groupBy("lang").sum("n")),
            )
            .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
            .where(F.col("share") >= min_ratio * F.col("top_share"))
            .withColumn("place", F.row_number().over(frequency_window))
            .where(F.col("place") <= profile_size)
            .groupBy("lang")
            .agg(F.collect_list("gram"))
            .collect()
        )
    profiles = {
        language: np.array(hashes, np.int64).view(np.uint64)
        for language, hashes in top_ngrams
    }
    return LanguageFilters.of(profiles, orders)


def _add_language_predictions(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    prediction = apply_text_udf(
        filters.verdicts, "lang_pred string, score double", F.col("text")
    )
    return pack_rows(docs, verdict=prediction).select("row", "verdict.*")


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Only ``text`` is read, without truncation. A text that is null or has no letters gets ``und``
    with a score of 0, as does every text if no language was fitted. Ties go to the label that sorts
    first. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with the same names are replaced.
    """
    return unpack_rows(_add_language_predictions(docs, filters), "lang_pred", "score")


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unpack_rows(_add_language_predictions(docs, filters).where(is_known))
