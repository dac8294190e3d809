"""Rank event descriptions by BM25 relevance to a query."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.text import tokenize_query, words
from tocsin.operators.ranking import asc_nulls_last_keys, top_per_group
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize_with_metrics

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def bm25_scores(facts_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return the ``event_id`` and ``score`` of each fact whose description contains any term.

    A single pass over the text computes term frequencies, document lengths and corpus statistics.
    """
    term_frequencies = {
        f"term_{index}": F.size("words") - F.size(F.array_remove("words", term))
        for index, term in enumerate(terms)
    }
    documents_df, corpus_stats = materialize_with_metrics(
        facts_df.where("description IS NOT NULL")
        .select("event_id", words("description").alias("words"))
        .withColumns({"length": F.size("words"), **term_frequencies})
        .drop("words"),
        n_documents=F.expr("count_if(length > 0)"),
        mean_length=F.expr("avg(nullif(length, 0))"),
        **{name: F.count_if(F.col(name) > 0) for name in term_frequencies},
    )
    relative_length = F.col("length") / (corpus_stats["mean_length"] or 1)
    length_norm = (relative_length * BM25_B + (1 - BM25_B)) * BM25_K1
    score = F.lit(0.0)
    for name in term_frequencies:
        doc_frequency = corpus_stats[name]
        idf = math.log1p(
            (corpus_stats["n_documents"] - doc_frequency + 0.5) / (doc_frequency + 0.5)
        )
        score += F.col(name) * (idf * (BM25_K1 + 1)) / (F.col(name) + length_norm)
    return documents_df.select("event_id", score.alias("score")).where("score > 0")


def rank_search_results(
    spark: SparkSession,
    data_dir: str,
    query: str = "fire night market café",
    limit: int | None = 100,
) -> DataFrame:
    """Return the top events for a query, ranked by the BM25 score of their descriptions."""
    scores_df = bm25_scores(
        open_star(spark, data_dir).with_spread_facts().facts, tokenize_query(query)
    )
    ranked_df = top_per_group(
        scores_df,
        [],
        [F.round("score", 6).desc(), *asc_nulls_last_keys("event_id")],
        limit,
    )
    return ranked_df.selectExpr("int(rank) AS rank", "event_id", "score")
