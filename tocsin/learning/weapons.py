"""Predict the weapon of a secondary feed record from its description using naive Bayes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.cells import is_missing, fill_missing
from tocsin.functions.text import words
from tocsin.learning.evaluation import (
    accuracy,
    report_quality,
    assign_split_by_position,
)
from tocsin.operators.ranking import first_per_key
from tocsin.operators.skew import skew_aware_join, compute_num_tasks
from tocsin.schemas import SECONDARY_RAW, UNKNOWN
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_feed
from tocsin.workspace import materialize, materialize_with_metrics, resolve_output_path

# Term-weapon counts are sparse, so standard add-one smoothing would dominate for rare weapons.
SMOOTHING = 0.05
# Maximum number of weights to broadcast; the rest are joined by term.
BROADCAST_WEIGHTS = 200_000
# Target number of (record, weapon) scores for each task to aggregate and rank.
SCORES_PER_TASK = 250_000


def _description_terms() -> Column:
    return F.array_distinct(words("description"))


@dataclass(frozen=True)
class WeaponModel:
    """Naive Bayes model stored as two tables, so vocabulary size and class count are unbounded.

    ``weights`` has one row per observed (term, weapon) pair. ``weapons`` has the record and term
    counts for each weapon.
    """

    weights: DataFrame
    weapons: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> "WeaponModel":
        """Train on ``description`` and ``actual_weapon``, and save the model to ``folder``."""
        examples = train_df.select(
            F.col("actual_weapon").alias("weapon"), _description_terms().alias("terms")
        )
        weapons = publish_table(
            examples.groupBy("weapon").agg(
                F.count("*").alias("n_records"), F.sum(F.size("terms")).alias("n_terms")
            ),
            files.join(folder, "weapons"),
        )
        weapon_terms = examples.select("weapon", F.explode("terms").alias("term"))
        counts = materialize(weapon_terms.groupBy("term", "weapon").count())
        smoothing_mass = counts.select("term").distinct().count() * SMOOTHING
        weights = skew_aware_join(counts, weapons, "weapon", "inner").select(
            "term",
            "weapon",
            F.log1p(F.col("count") / SMOOTHING).alias("lift"),
            F.log("n_records").alias("prior"),
            F.log(SMOOTHING / (F.col("n_terms") + smoothing_mass)).alias("floor"),
            # Summing these shares over a record's matches gives its in-vocabulary term count.
            (1 / F.count("*").over(Window.partitionBy("term"))).alias("share"),
        )
        return cls(publish_table(weights, files.join(folder, "weights")), weapons)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WeaponModel":
        """Load a model saved by ``fit``."""
        paths = (files.join(folder, name) for name in ("weights", "weapons"))
        return cls(*map(spark.read.parquet, paths))

    def commonest(self) -> Column:
        """Return the most frequent weapon in the training set, or null if the set is empty."""
        top_row = self.weapons.orderBy(F.desc("n_records"), "weapon").first()
        return F.lit(top_row and top_row.weapon).cast("string")

    def predict(self, records: DataFrame) -> DataFrame:
        """Predict the most likely weapon per ``src_order`` among those with a matching term.

        Falls back to the most frequent weapon if no term matches.
        """
        n_known_terms = F.sum("share").over(Window.partitionBy("src_order"))
        scored = (
            self._matches(records)
            .groupBy("src_order", "weapon", "prior", "floor")
            .agg(F.sum("lift").alias("lift"), F.sum("share").alias("share"))
            .withColumn(
                "score",
                F.round(F.expr("prior + lift") + F.col("floor") * n_known_terms, 9),
            )
        )
        top_scored = first_per_key(scored, ["src_order"], [F.desc("score"), "weapon"])
        predicted = F.coalesce("weapon", self.commonest()).alias("predicted_weapon")
        return top_scored.select("src_order", predicted)

    def _matches(self, records: DataFrame) -> DataFrame:
        """Join each record's terms to their weights (null if unknown), in bounded partitions.

        Common terms have a weight for nearly every weapon. They are broadcast-joined after
        repartitioning by record, so the large join output is never shuffled.
        """
        terms, record_metrics = materialize_with_metrics(
            records.select(
                "src_order",
                F.posexplode_outer(_description_terms()).alias("position", "term"),
            ),
            n_records=F.expr("count_if(coalesce(position, 0) = 0)"),
        )
        term_fan_out = self.weights.groupBy("term").agg(F.count("*").alias("n_weapons"))
        match_counts, match_metrics = materialize_with_metrics(
            terms.groupBy("term")
            .count()
            .join(term_fan_out, "term")
            .selectExpr("term", "n_weapons", "count * n_weapons AS n_matches"),
            n_matches=F.sum("n_matches"),
            widest=F.max("n_weapons"),
        )
        n_common = BROADCAST_WEIGHTS // (match_metrics["widest"] or 1)
        top_terms = match_counts.orderBy(F.desc("n_matches"), "term").limit(n_common)
        common_terms = F.broadcast(materialize(top_terms.select("term")))
        weight = F.struct(*self.weights.drop("term").columns)
        common_weights = self.weights.join(common_terms, "term", "left_semi")
        rare_weights = self.weights.join(common_terms, "term", "left_anti")

        n_records = record_metrics["n_records"]
        n_scores = n_records + min(
            match_metrics["n_matches"] or 0, n_records * self.weapons.count()
        )
        return (
            skew_aware_join(
                terms, rare_weights.select("term", weight.alias("rare")), "term"
            )
            .repartition(
                compute_num_tasks(records.sparkSession, n_scores, SCORES_PER_TASK),
                "src_order",
            )
            .join(
                F.broadcast(common_weights.select("term", weight.alias("common"))),
                "term",
                "left",
            )
            .select("src_order", F.coalesce("common", "rare").alias("weight"))
            .select("src_order", "weight.*")
        )


def classify_weapon_from_description(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the weapon for unlabelled and held-out records, and save the model."""
    output_path = resolve_output_path(spark, output_dir, "weapon_classifier")
    records = (
        read_feed(spark, data_dir, SECONDARY_RAW)
        .where(~is_missing("description"))
        .withColumn("actual_weapon", F.nullif(fill_missing("weapon"), F.lit(UNKNOWN)))
        .withColumn("subset", assign_split_by_position("actual_weapon"))
    )
    inference_df = records.where("subset != 'train'")
    model = WeaponModel.fit(
        records.where("subset = 'train'"), files.join(output_path, "model")
    )
    labels = inference_df.select("src_order", "subset", "actual_weapon")
    predictions = publish_table(
        labels.join(model.predict(inference_df), "src_order"),
        files.join(output_path, "predictions"),
    )
    report_quality(
        predictions.where("subset = 'test'"),
        output_path,
        accuracy=accuracy(F.col("predicted_weapon"), "actual_weapon"),
        baseline_accuracy=accuracy(model.commonest(), "actual_weapon"),
    )
    return predictions
