"""Impute missing fatality counts in the main feed using ridge regression on a log scale."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.feeds import main_feed
from tocsin.functions.cells import as_double, strip_or_default
from tocsin.learning.evaluation import report_quality, assign_split_by_position
from tocsin.schemas import UNKNOWN
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.workspace import (
    run_concurrently,
    materialize,
    materialize_with_count,
    resolve_output_path,
)

FEATURE_BUCKETS = 1 << 9
# Number of injury bins per unit of log1p(nwound).
INJURY_STEPS = 4
_MAX_COUNT = 2**31 - 1
_FEATURES = ["attack", "target", "injury_grade", "attack_and_harm", "log_injuries"]


def _parse_count(name: str) -> Column:
    value = as_double(name)
    return F.when(value.between(0, _MAX_COUNT), value).cast("int")


def add_features(records: DataFrame) -> DataFrame:
    """Add feature columns to raw main feed records, tolerating malformed values in any field."""
    injury_bin = F.round(F.log1p(_parse_count("nwound")) * INJURY_STEPS).cast("int")
    return records.withColumns(
        {
            "attack": F.lower(strip_or_default("attacktype1_txt", UNKNOWN)),
            "target": F.lower(strip_or_default("targtype1_txt", UNKNOWN)),
            "injury_grade": F.coalesce(injury_bin, F.lit(-1)),
        }
    ).withColumns(
        {
            "attack_and_harm": F.concat_ws("/", "attack", F.signum("injury_grade")),
            "log_injuries": F.greatest("injury_grade", F.lit(0)) / INJURY_STEPS,
        }
    )


def fit_fatality_model(training: DataFrame) -> PipelineModel | None:
    """Fit a model of log1p(fatalities) on ``add_features`` output; return None if it is empty.

    Least squares needs only the row count and mean label of each feature combination, so the
    records are pre-aggregated before fitting.
    """
    weighted_samples, n_samples = materialize_with_count(
        training.groupBy(_FEATURES).agg(
            F.count("*").alias("weight"), F.avg(F.log1p("actual_nkill")).alias("label")
        )
    )
    if not n_samples:
        return None
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=["injury_grade"],
        outputCol="features",
        numFeatures=FEATURE_BUCKETS,
    )
    regression = LinearRegression(
        weightCol="weight", regParam=0.001, standardization=False
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_samples)


def predict_fatalities(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_nkill`` to the output of ``add_features``."""
    count = F.least(F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(_MAX_COUNT))
    return model.transform(features_df).withColumn("predicted_nkill", count)


def impute_missing_fatalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fatalities for unlabelled and held-out records, and save the model."""
    folder = resolve_output_path(spark, output_dir, "fatality_model")
    base_columns = ["src_order", "subset", "actual_nkill"]
    records = materialize(
        add_features(main_feed.read_records(spark, data_dir))
        .withColumn("actual_nkill", _parse_count("nkill"))
        .withColumn("subset", assign_split_by_position("actual_nkill"))
        .select(*base_columns, *_FEATURES)
    )
    records_to_score = records.where("subset != 'train'")
    model = fit_fatality_model(records.where("subset = 'train'"))
    if model is None:
        return records_to_score.selectExpr(*base_columns, "0d AS predicted_nkill")

    scored = predict_fatalities(model, records_to_score).select(
        *base_columns, "predicted_nkill"
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: publish_table(scored, files.join(folder, "predictions")),
        lambda: model.write().overwrite().save(files.join(folder, "model")),
    )
    report_quality(
        predictions.where("subset = 'test'"),
        folder,
        log_rmse=F.expr(
            "sqrt(avg(pow(log1p(predicted_nkill) - log1p(actual_nkill), 2)))"
        ),
        baseline_log_rmse=F.stddev_pop(F.log1p("actual_nkill")),
    )
    return predictions
