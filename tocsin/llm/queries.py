"""Report queries that run each operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding, label). See each operator's docstring for edge cases.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.circulant_minhash import SimilarityConfig
from tocsin.llm.embedding_dedup import group_near_embeddings
from tocsin.llm.language import identify_language, fit_language_filters
from tocsin.llm.line_dedup import LineIndex
from tocsin.llm.mixing import allocate_copies, compute_source_rates
from tocsin.llm.near_dedup import group_near_duplicates
from tocsin.llm.personal_data import PATTERN_KINDS, find_personal_data
from tocsin.llm.piece_model import SentencePieceModel
from tocsin.llm.rows import text_or_empty
from tocsin.llm.secret_scans import GENERIC_RULES, scan_secrets
from tocsin.llm.tokenization import encode
from tocsin.llm.top_k import quantize, search_top_k
from tocsin.llm.toxicity import train_toxicity_model, score_toxicity
from tocsin.sources import files
from tocsin.workspace import generate_unique_path, materialize

DEFAULT_MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
NUM_LINE_BATCHES = 4


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def load_sentencepiece_model(model_path: str | None = None) -> SentencePieceModel:
    """Load the model from a local path, defaulting to the standard model in ``TOKENIZER_DIR``."""
    path = model_path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceModel(Path(path).read_bytes())


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _summarize_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return span counts and a digest for the given kinds, plus all spans as a string."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: addresses, phone and card numbers, and accounts."""
    return _summarize_spans(
        find_personal_data(_read_document_texts(spark, data_dir)), PATTERN_KINDS
    )


def secret_report(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans. Pass ``cache_dir`` to reuse scan results across runs."""
    spans_df = scan_secrets(
        _read_document_texts(spark, data_dir),
        cache_dir or generate_unique_path(spark, "ledger"),
    )
    return _summarize_spans(spans_df, [rule.kind for rule in GENERIC_RULES])


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label, linking pairs with cosine similarity >= 0.98."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    grouped_df = group_near_embeddings(embeddings_df, 0.98, within="label")
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each ``vec_id`` divisible by 100."""
    vectors_df = materialize(
        quantize(read_corpus_table(spark, data_dir, "embeddings"), 1024)
    )
    return search_top_k(vectors_df.where("vec_id % 100 = 0"), vectors_df, 10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = _read_document_texts(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions_df = identify_language(
        docs, fit_language_filters(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check that decoding restores its text."""
    encoded_df = encode(
        _read_document_texts(spark, data_dir),
        load_sentencepiece_model(model_path),
        verify=True,
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), "round_trips"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix, including repeats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return allocate_copies(
        docs, compute_source_rates(docs, **DEFAULT_MIX_CONFIG)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    return group_near_duplicates(
        _read_document_texts(spark, data_dir), SimilarityConfig(3, 0.85)
    )


def repeated_line_report(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Report the duplicate lines dropped per document and a digest of the remaining text."""
    index = LineIndex(spark, index_dir or generate_unique_path(spark, "lines"))
    deduplicated_df = index.deduplicate(
        _read_document_texts(spark, data_dir), NUM_LINE_BATCHES
    )
    kept_sha256 = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", kept_sha256)
