"""Train/test splitting and holdout evaluation shared by the prediction jobs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.sources import files
from tocsin.sources.sinks import publish_json

log = logging.getLogger(__name__)

# Hold out one in every N labelled records for testing.
HOLD_OUT_EVERY = 5


def assign_split(label: Column, is_held_out: Column) -> Column:
    """Assign each row a split: "unknown" if unlabelled, "test" if held out, otherwise "train"."""
    return (
        F.when(label.isNull(), "unknown").when(is_held_out, "test").otherwise("train")
    )


def assign_split_by_position(label_col: str) -> Column:
    """Apply ``assign_split`` to feed records, holding out rows by ``src_order``."""
    return assign_split(F.col(label_col), F.col("src_order") % HOLD_OUT_EVERY == 0)


def accuracy(predicted: Column, label_col: str) -> Column:
    """Compute the fraction of correct predictions; a missing prediction counts as incorrect."""
    return F.avg(predicted.eqNullSafe(F.col(label_col)).cast("double"))


def report_quality(
    test_df: DataFrame, folder: str, **metrics: Column
) -> dict[str, float | None]:
    """Compute test set metrics, log them and write them as JSON to ``quality`` in ``folder``."""
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    summary = test_df.agg(F.count("*").alias("n_held_out"), *agg_exprs)
    results = publish_json(summary, files.join(folder, "quality")).first().asDict()
    log.info("Held-out quality in %s: %s", folder, results)
    return results
