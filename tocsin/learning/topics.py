"""Discover topics in event descriptions by running k-means on their TF-IDF vectors."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.literals import nested_literal
from tocsin.functions.text import words
from tocsin.operators.ranking import top_per_group
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import (
    run_concurrently,
    materialize,
    materialize_with_count,
    resolve_output_path,
)

TERMS_PER_TOPIC = 6


def add_terms(facts: DataFrame) -> DataFrame:
    """Add ``terms``: the description's distinct words, without numbers and English stop words."""
    stop_words = nested_literal(
        StopWordsRemover.loadDefaultStopWords("english"), "array<string>"
    )
    without_digits = F.regexp_replace("description", r"\p{Nd}+", " ")
    return facts.withColumn("terms", F.array_except(words(without_digits), stop_words))


def fit_topic_model(
    documents: DataFrame, n_documents: int, n_topics: int, n_buckets: int = 1 << 15
) -> PipelineModel | None:
    """Fit a model that maps ``terms`` to ``topic_id``, or return None if all weights are zero.

    Terms are hashed into ``n_buckets`` buckets weighted by inverse document frequency. A bucket
    that occurs in only one document gets zero weight, since it cannot make two documents similar.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_buckets, binary=True
    )
    buckets = hashing_tf.transform(documents).select(
        F.explode(F.unwrap_udt("counts")["indices"])
    )
    weights = np.zeros(n_buckets)
    for bucket, doc_freq in buckets.groupBy("col").count().collect():
        weights[bucket] = np.log(n_documents / doc_freq) * (1 - 1 / doc_freq)
    if not weights.any():
        return None
    idf_vector = Vectors.dense(weights)
    stages = [
        hashing_tf,
        ElementwiseProduct(
            scalingVec=idf_vector, inputCol="counts", outputCol="weights"
        ),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_topics, predictionCol="topic_id", tol=0.01, seed=1, solver="row"
    )
    return PipelineModel(
        [*stages, kmeans.fit(PipelineModel(stages).transform(documents))]
    )


def assign_topics(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Add ``topic_id``, which is null for documents with no positively weighted terms."""
    has_weighted_terms = F.array_max(F.unwrap_udt("weights")["values"]) > 0
    topic_id = F.when(has_weighted_terms, F.col("topic_id")).alias("topic_id")
    return model.transform(documents).select(*documents.columns, topic_id)


def topic_terms(assignments: DataFrame, n_topics: int) -> list[list[str]]:
    """Return the terms most overrepresented in each topic compared with all other topics."""
    assignments = assignments.where("topic_id IS NOT NULL")
    sizes = dict(assignments.groupBy("topic_id").count().collect())
    size = F.lit([sizes.get(topic, 0) for topic in range(n_topics)])[F.col("topic_id")]
    other_count = F.sum("count").over(Window.partitionBy("term")) - F.col("count")
    freq_diff = F.col("count") / size - other_count / F.greatest(
        sum(sizes.values()) - size, F.lit(1)
    )
    term_scores = (
        assignments.select("topic_id", F.explode("terms").alias("term"))
        .groupBy("topic_id", "term")
        .count()
        .withColumn("lead", freq_diff)
        .where("lead > 0")
    )
    top_terms = top_per_group(
        term_scores, ["topic_id"], [F.desc("lead"), "term"], TERMS_PER_TOPIC
    )
    ranked = sorted(top_terms.select("rank", "topic_id", "term").collect())
    return [
        [row.term for row in ranked if row.topic_id == topic]
        for topic in range(n_topics)
    ]


def description_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign a topic and its top terms to each event with a description, and save the model."""
    output_path = resolve_output_path(spark, output_dir, "description_topics")
    events = (
        open_star(spark, data_dir).with_spread_facts().facts.where("description != ''")
    )
    documents, n_documents = materialize_with_count(
        add_terms(events).select("event_id", "terms")
    )
    model = fit_topic_model(documents, n_documents, n_topics)
    if model is None:
        return documents.selectExpr(
            "event_id",
            "int(NULL) AS topic_id",
            "cast(NULL AS array<string>) AS topic_terms",
        )
    assignments = materialize(assign_topics(model, documents))
    top_terms = nested_literal(
        topic_terms(assignments, n_topics), "array<array<string>>"
    )[F.col("topic_id")]
    assignments = assignments.select(
        "event_id", "topic_id", top_terms.alias("topic_terms")
    )
    topics, _ = run_concurrently(
        spark,
        lambda: publish_table(assignments, files.join(output_path, "event_topics")),
        lambda: model.write().overwrite().save(files.join(output_path, "model")),
    )
    return topics
