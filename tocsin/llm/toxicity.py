"""Score toxicity with a classifier regularized for counterfactual fairness.

Abusive text often names its targets, so a naive classifier learns that identity terms are toxic.
To counter this, each labeled sentence with an identity term is rewritten with every other term in
the same category, and the change in the logit is penalized (Garg et al., "Counterfactual Fairness
in Text Classification through Robustness", 2019).

The model is a logistic regression on binary word and prefix features, so the change in the logit is
the dot product of the weights and the feature difference. Adding that difference as one toxic and
one non-toxic example yields the smooth penalty log cosh(change / 2), which lets MLlib optimize the
whole objective in a single fit.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.rows import deterministic_uniform
from tocsin.llm.texts import (
    hash_strings,
    apply_text_udf,
    find_sorted_indices,
    sorted_distinct,
    split_words,
)
from tocsin.workspace import intermediate_scope, materialize_with_metrics

# Categories of terms that are interchangeable in a sentence. Each starts with a neutral placeholder.
IDENTITY_TERMS = (
    (
        "local",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "locals",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "tall",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "transgender",
        "homosexual",
    ),
    (
        "nearby",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "regional",
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "turkish",
    ),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees"),
    ("busy", "blind", "deaf", "disabled", "autistic", "elderly", "female", "male"),
)

_STEM_LENGTH = 4
_SENTENCE_END = re.compile(r"[.!?\n]")
# Value of the constant bias feature. It is large so that the intercept is barely regularized.
_BIAS = 10.0
# Log-likelihood ratio too high to occur by chance, even across many millions of features.
_SIGNIFICANCE_THRESHOLD = 20.0


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-letter characters with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


def _hash_word_features(words: pa.Array) -> np.ndarray:
    """Return two hashes per word: one for the full word and one for its prefix."""
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
    return np.column_stack([hash_strings(words), stem_hashes]).view(np.int64)


def _extract_features(texts: pa.Array) -> pa.ListArray:
    words = split_words(_normalize_texts(texts))
    features = np.split(
        _hash_word_features(words.distinct)[words.index], words.bounds[1:]
    )[:-1]
    return pa.array(
        [sorted_distinct(hashes.ravel()) for hashes in features], pa.list_(pa.int64())
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with sorted feature hashes, their weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = split_words(_normalize_texts(texts))
        feature_indices = find_sorted_indices(
            self.features, _hash_word_features(words.distinct).ravel()
        )
        feature_indices = feature_indices.reshape(-1, 2)[words.index]
        text_feature_keys = (words.owners()[:, None] << 32 | feature_indices)[
            feature_indices >= 0
        ]
        text_indices, feature_indices = np.divmod(
            sorted_distinct(text_feature_keys), 1 << 32
        )
        logits = self.intercept + np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return pa.array((1 + np.tanh(logits / 2)) / 2)


def _swap_identity_terms(
    terms: Sequence[Sequence[str]], text: str
) -> Iterator[tuple[str, str]]:
    """Yield all (original, counterfactual) pairs for sentences that contain an identity term."""
    for sentence in (
        _normalize_texts(pa.array(_SENTENCE_END.split(text))).unique().to_pylist()
    ):
        words = set(sentence.split())
        for category in terms:
            for term in words.intersection(category[1:]):
                for replacement in set(category) - {term}:
                    yield " ".join(words), " ".join(words - {term} | {replacement})


def _counterfactual_features(
    terms: Sequence[Sequence[str]], known: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the features unique to each original (``plus``) and its counterfactual (``minus``)."""
    term_pattern = (
        r"(?i)\b("
        + "|".join(re.escape(term) for category in terms for term in category[1:])
        + r")\b"
    )
    schema = pa.schema({"plus": pa.list_(pa.int32()), "minus": pa.list_(pa.int32())})
    for batch in batches:
        for text in batch["text"].filter(
            pc.match_substring_regex(batch["text"], term_pattern)
        ):
            diffs = []
            for pair in _swap_identity_terms(terms, text.as_py()):
                before, after = map(
                    set, _feature_indices(known, pa.array(pair)).to_pylist()
                )
                diffs.append(
                    {"plus": sorted(before - after), "minus": sorted(after - before)}
                )
            yield pa.RecordBatch.from_pylist(diffs, schema)


def _feature_indices(known: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Return the indices of each text's features in ``known``, skipping unknown features."""
    indices_per_text = (
        find_sorted_indices(known, hashes.values.to_numpy())
        for hashes in _extract_features(texts)
    )
    return pa.array(
        [indices[indices >= 0] for indices in indices_per_text], pa.list_(pa.int32())
    )


def _select_features(
    examples: DataFrame, toxic_rate: float, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxicity and a confidence for each.

    Features are scaled by their confidence (0 to 1) during training, so spurious ones are
    regularized most heavily.
    """
    n_texts, n_toxic = F.count("*"), F.sum("label")
    log_likelihood_ratio = sum(
        F.when(count > 0, count * F.log(count / (n_texts * prior))).otherwise(0)
        for count, prior in ((n_toxic, toxic_rate), (n_texts - n_toxic, 1 - toxic_rate))
    )
    features = apply_text_udf(_extract_features, "array<bigint>", F.col("text"))
    selected = (
        examples.select("label", F.explode_outer(features).alias("feature"))
        .groupBy("feature")
        .agg(log_likelihood_ratio.alias("surprise"), F.avg("label").alias("share"))
        .where(F.col("feature").isNotNull() & (F.col("share") > toxic_rate))
        .orderBy(F.desc("surprise"), "feature")
        .take(n_features)
    )
    selected.sort()
    llr_scores = np.array([row.surprise for row in selected])
    confidence = (
        llr_scores / min(llr_scores.max(initial=1e-9), _SIGNIFICANCE_THRESHOLD)
    ).clip(max=1) ** 2
    return np.array([row.feature for row in selected], np.int64), confidence


def _build_training_rows(
    examples: DataFrame,
    known: np.ndarray,
    confidence: np.ndarray,
    terms: Sequence[Sequence[str]],
    fairness: float,
) -> DataFrame:
    """Build MLlib ``features``, ``label`` and ``weight`` for the texts and their counterfactuals."""
    # MLlib ignores zero-variance features. All-zero rows, whose loss is independent of the weights,
    # give the bias feature some variance even when there are no counterfactuals.
    zero_rows = examples.select(F.array(), F.array(), "label", F.lit(1.0))
    texts = examples.select(
        apply_text_udf(
            partial(_feature_indices, known), "array<int>", F.col("text")
        ).alias("plus"),
        F.array().alias("minus"),
        "label",
        F.lit(1.0).alias("weight"),
    )
    counterfactuals = (
        examples.select("text")
        .mapInArrow(
            partial(_counterfactual_features, terms, known),
            "plus array<int>, minus array<int>",
        )
        .where("plus != minus")
        .select("*", F.explode(F.lit([0, 1])), F.lit(float(fairness)))
    )
    bias_index = len(known)

    @F.udf(VectorUDT(), useArrow=False)
    def to_sparse_vector(
        plus: list[int], minus: list[int], is_text: bool
    ) -> SparseVector:
        entries = dict(zip(plus, confidence[plus])) | dict(
            zip(minus, -confidence[minus])
        )
        return SparseVector(bias_index + 1, entries | {bias_index: _BIAS * is_text})

    return (
        texts.withColumn("is_text", F.lit(True))
        .union(counterfactuals.union(zero_rows).withColumn("is_text", F.lit(False)))
        .groupBy("plus", "minus", "is_text", "label")
        .agg(F.sum("weight").alias("weight"))
        .select(
            to_sparse_vector("plus", "minus", "is_text").alias("features"),
            "label",
            "weight",
        )
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 50_000,
    n_features: int = 2048,
    fairness: float = 1.0,
    sparsity: float = 0.3,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train the model on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label.

    At most ``max_labels`` ids are sampled by hash, which bounds the broadcast size. ``fairness`` is
    the weight of a counterfactual pair relative to a labeled text, and ``sparsity`` is the relative
    weight of the L1 penalty. Rows with a null label or id are skipped, and ids with conflicting
    labels count as toxic. If either class is missing, the model predicts the smoothed toxic rate
    for every text.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(deterministic_uniform("doc_id"), "doc_id")
        .limit(max_labels)
    )
    with intermediate_scope(docs.sparkSession):
        examples, label_counts = materialize_with_metrics(
            docs.select("doc_id", F.col("text").cast("string")).join(
                F.broadcast(sampled_labels), "doc_id"
            ),
            n_texts=F.count("*"),
            n_toxic=F.count_if(F.col("label") == 1),
        )
        n_texts = label_counts["n_texts"]
        n_toxic = label_counts["n_toxic"]
        if n_toxic in (0, n_texts):
            odds = (n_toxic + 0.5) / (n_texts - n_toxic + 1)
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), float(np.log(odds))
            )
        known, confidence = _select_features(examples, n_toxic / n_texts, n_features)
        training_rows, totals = materialize_with_metrics(
            _build_training_rows(examples, known, confidence, identity_terms, fairness),
            weight=F.sum("weight"),
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=sparsity / totals["weight"],
            elasticNetParam=0.9,
            fitIntercept=False,
            standardization=False,
        )
        *weights, bias = regression.fit(training_rows).coefficients.toArray()
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        known[nonzero_indices], (weights * confidence)[nonzero_indices], bias * _BIAS
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that ``text`` is toxic.

    Only ``text`` is used and it is never truncated, so abuse at the end of a long text counts as
    much as in a short one. Null and empty texts get the intercept-only score. Duplicate rows get
    identical scores, empty input gives empty output, and an existing ``score`` column is overwritten.
    """
    return docs.withColumn(
        "score", apply_text_udf(model.scores, "double", F.col("text"))
    )
