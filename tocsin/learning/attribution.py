"""Predict the group responsible for an unattributed event.

There are too many groups for a classifier with one weight vector per class, so the model consists
of two count tables. ``presence`` holds each group's event counts per place, both overall and per
context (time period, or attack and target type). An event is scored against all groups in the most
specific place known to the model: its city, its country or the global fallback. ``habits`` holds
each group's profile of counts by attack type, target type and year, which reweights the scores as
in naive Bayes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tocsin.learning.evaluation import accuracy, report_quality, assign_split
from tocsin.learning.kernels import find_best_groups
from tocsin.operators.ranking import first_per_key
from tocsin.operators.skew import HotKeys, skew_aware_join, compute_num_tasks
from tocsin.operators.star import Star
from tocsin.schemas import DATE_FK, LOCATION_FK, PRIMARY_GROUP_FK
from tocsin.sources import files
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)

HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)

# Place keys for an event, from most to least specific.
PLACE_KEY_EXPRS = {
    "in_city": "xxhash64('city', struct(country_txt, city))",
    "in_country": "xxhash64('country', country_txt)",
    "anywhere": "0L",
}
# Weight of each context within a place. Periods are two sets of 4-year buckets, offset by 2 years.
CONTEXT_WEIGHTS = {
    "iyear div 4": 1.0,
    "(iyear + 2) div 4": 1.0,
    "attacktype_id, '-', targettype_id": 0.3,
    "'always'": 0.3,
}
# Group profile features, each with the cardinality used to smooth unseen values.
PROFILE_FEATURES = {"attacktype_id": 10, "targettype_id": 15, "iyear": 25}

_CONTEXT_KEYS = [
    f"xxhash64({index}, {columns})" for index, columns in enumerate(CONTEXT_WEIGHTS)
]
_QUERY_COLUMNS = ["place", *PROFILE_FEATURES]
# Each place's candidate groups are split into shards (``piece``). Shards and their queries are
# then bucketed by a cogroup key (``tile``).
_GROUPS_PER_PIECE = 2048
_ROWS_PER_TILE = 20_000
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class AttributionModel:
    """Per-place counts (``presence``) and group profiles (``habits``) from attributed events."""

    presence: DataFrame
    habits: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, folder: str) -> "AttributionModel":
        """Fit on attributed rows from ``get_labelled_events`` and save the model to ``folder``."""
        tables = run_concurrently(
            training.sparkSession,
            lambda: publish_table(
                _aggregate_group_presence(training), files.join(folder, "presence")
            ),
            lambda: publish_table(
                _build_group_profiles(training), files.join(folder, "habits")
            ),
        )
        return cls(*tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AttributionModel":
        """Load a model saved by ``fit``."""
        paths = (files.join(folder, name) for name in ("presence", "habits"))
        return cls(*map(spark.read.parquet, paths))

    def predict(self, events: DataFrame) -> DataFrame:
        """Return ``predicted_group`` and its normalized score (``confidence``) per ``event_id``.

        Scoring runs once per distinct query (place, year, attack type and target type), so the
        number of queries per place is bounded regardless of its event volume.
        """
        places, metrics = materialize_with_metrics(
            self.presence.groupBy("place")
            .count()
            .withColumn("n_pieces", F.ceil(F.col("count") / _GROUPS_PER_PIECE)),
            n_rows=F.sum("count"),
        )
        queries = materialize(_build_queries(events, places))
        query_predictions = (
            self._partial_answers(
                queries.drop("event_id").distinct(), places, metrics["n_rows"] or 0
            )
            .groupBy(_QUERY_COLUMNS)
            .agg(
                F.expr(
                    "max_by(group_name, struct(score, group_name)) AS predicted_group"
                ),
                F.expr("max(score) / sum(total) AS confidence"),
            )
        )
        predictions = skew_aware_join(
            queries,
            materialize(query_predictions),
            _QUERY_COLUMNS,
            "inner",
            null_safe=True,
        )
        return predictions.select("event_id", "predicted_group", "confidence")

    def _partial_answers(
        self, queries: DataFrame, places: DataFrame, n_candidates: int
    ) -> DataFrame:
        """Run ``find_best_groups`` per tile, without materializing query-group pairs as rows."""
        queries, metrics = materialize_with_metrics(queries, n_rows=F.sum("n_pieces"))
        n_rows = n_candidates + (metrics["n_rows"] or 0)
        n_tasks = compute_num_tasks(
            queries.sparkSession, n_rows, _ROWS_PER_TILE * _TILES_PER_TASK
        )
        n_tiles = n_tasks * _TILES_PER_TASK

        def group_by_tile(df: DataFrame) -> GroupedData:
            tile = F.expr(f"(pmod(xxhash64(place), {n_tiles}) + piece) % {n_tiles}")
            tiles = df.withColumn("tile", tile).drop("piece", "n_pieces")
            return tiles.repartition(n_tasks, "tile").groupBy("tile")

        sharded_places = materialize(
            places.where("n_pieces > 1").select("place", "n_pieces")
        )
        candidates = skew_aware_join(self.presence, self.habits, "group_name", "inner")
        candidates = skew_aware_join(
            candidates, sharded_places, "place", hot=HotKeys(self.presence, ["place"])
        )
        candidate_shard = F.expr("pmod(xxhash64(group_name), coalesce(n_pieces, 1))")
        # A place's shards map to consecutive tiles; replicate each query only once per tile.
        query_shards = F.expr(f"explode(sequence(0L, least(n_pieces, {n_tiles}) - 1))")
        weights = {
            f"context_{index}": weight
            for index, weight in enumerate(CONTEXT_WEIGHTS.values())
        }
        queries = queries.withColumns(dict(zip(weights, map(F.expr, _CONTEXT_KEYS))))
        result_columns = [
            "string(NULL) AS group_name",
            "double(NULL) AS score",
            "double(NULL) AS total",
        ]
        schema = queries.selectExpr(*_QUERY_COLUMNS, *result_columns).schema
        return (
            group_by_tile(queries.withColumn("piece", query_shards))
            .cogroup(group_by_tile(candidates.withColumn("piece", candidate_shard)))
            .applyInArrow(
                lambda left, right: find_best_groups(
                    left, right, weights, PROFILE_FEATURES
                ),
                schema,
            )
        )


def _build_queries(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return each event's most specific known ``place``, its shard count and profile features."""
    joined = keyed_events = events.withColumns(
        {name: F.expr(key) for name, key in PLACE_KEY_EXPRS.items()}
    )
    for name in ("in_city", "in_country"):
        shard_counts = places.selectExpr(
            f"place AS {name}", f"n_pieces AS pieces_{name}"
        )
        joined = skew_aware_join(
            joined, shard_counts, name, hot=HotKeys(keyed_events, [name])
        )
    n_global_shards = (
        places.where(f"place = {PLACE_KEY_EXPRS['anywhere']}")
        .agg(F.max("n_pieces"))
        .first()[0]
    )
    joined = joined.withColumn("pieces_anywhere", F.lit(n_global_shards or 1))
    place = F.coalesce(
        *(
            F.when(F.isnotnull(f"pieces_{name}"), F.col(name))
            for name in PLACE_KEY_EXPRS
        )
    )
    n_shards = F.coalesce(*(f"pieces_{name}" for name in PLACE_KEY_EXPRS))
    return joined.select(
        "event_id", place.alias("place"), n_shards.alias("n_pieces"), *PROFILE_FEATURES
    )


def _aggregate_group_presence(training: DataFrame) -> DataFrame:
    return (
        training.selectExpr(
            "*", f"explode(array({', '.join(PLACE_KEY_EXPRS.values())})) AS place"
        )
        .selectExpr(
            "place",
            "group_name",
            f"explode(array({', '.join(_CONTEXT_KEYS)})) AS context",
        )
        .groupBy("place", "group_name", "context")
        .count()
        .groupBy("place", "group_name")
        .agg(F.expr("map_from_entries(collect_list(struct(context, count))) AS counts"))
    )


def _build_group_profiles(training: DataFrame) -> DataFrame:
    count_maps = [
        F.expr(
            f"map_from_entries(collect_list(struct(value, count))"
            f" FILTER (WHERE habit = '{name}' AND value IS NOT NULL)) AS {name}_counts"
        )
        for name in PROFILE_FEATURES
    ]
    return (
        training.unpivot("group_name", list(PROFILE_FEATURES), "habit", "value")
        .groupBy("group_name", "habit", "value")
        .count()
        .groupBy("group_name")
        .agg(F.expr(f"sum(count) div {len(PROFILE_FEATURES)} AS n_events"), *count_maps)
    )


def get_labelled_events(star: Star) -> DataFrame:
    """Return the features and group label, if known, of facts with a unique, non-null id."""
    keys = [
        "date_id",
        "location_id",
        "attacktype_id",
        "targettype_id",
        "primary_group_id",
    ]
    unique_facts = (
        star.facts.where("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.count("*").alias("n_rows"), *(F.max(key).alias(key) for key in keys))
        .where("n_rows = 1")
    )
    events = star.with_named_groups().attach(
        unique_facts, DATE_FK, LOCATION_FK, PRIMARY_GROUP_FK, how="left"
    )
    return events.select(
        "event_id", "group_name", "country_txt", "city", "iday", *PROFILE_FEATURES
    )


def attribute_unknown_perpetrators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, then predict the group for unattributed and held-out events."""
    folder = resolve_output_path(spark, output_dir, "attribution")
    events = materialize(
        get_labelled_events(open_star(spark, data_dir)).withColumn(
            "subset",
            assign_split(F.col("group_name"), F.col("iday").isin(*HELD_OUT_DAYS)),
        )
    )
    training = events.where("subset = 'train'")
    events_to_score = events.where("subset != 'train'").withColumnRenamed(
        "group_name", "actual_group"
    )
    model = AttributionModel.fit(training, files.join(folder, "model"))
    predictions = publish_table(
        events_to_score.select("event_id", "subset", "actual_group", "country_txt")
        .join(model.predict(events_to_score), "event_id", "left")
        .fillna(0.0, ["confidence"]),
        files.join(folder, "predictions"),
    )

    group_counts = training.groupBy("country_txt", "group_name").count()
    baseline = first_per_key(
        group_counts, ["country_txt"], [F.desc("count"), "group_name"]
    )
    report_quality(
        skew_aware_join(
            predictions.where("subset = 'test'"),
            baseline,
            "country_txt",
            null_safe=True,
        ),
        folder,
        accuracy=accuracy(F.col("predicted_group"), "actual_group"),
        baseline_accuracy=accuracy(F.col("group_name"), "actual_group"),
    )
    return predictions.drop("country_txt")
