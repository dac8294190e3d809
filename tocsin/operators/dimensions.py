"""Build dimension and fact rows from incidents.

Every feed is first mapped to a common incident schema: a sortable ``arrival``, an ``event_id``, the
two counts, and the ``values`` of each foreign key that the feed populates. Initial and incremental
loads then share the same logic, with an initial load running against empty dimensions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.numbering import add_row_number_after_max, add_row_number
from tocsin.operators.ranking import first_per_key
from tocsin.operators.skew import (
    HotKeys,
    fits_broadcast,
    skew_aware_join,
    prefilter_by_keys,
)
from tocsin.operators.star import Star
from tocsin.schemas import (
    ATTACK_TYPE_FK,
    DATE_FK,
    DIM_LOCATION,
    FACT_EVENTS,
    FOREIGN_KEYS,
    ADDITIONAL_GROUP_FKS,
    LOCATION_FK,
    PLACE_COLUMNS,
    PRIMARY_GROUP_FK,
    ForeignKey,
    Table,
)
from tocsin.workspace import map_concurrently


@dataclass(frozen=True)
class FeedSpec:
    """The foreign keys that a feed populates and the natural key of its locations."""

    keys: tuple[ForeignKey, ...]
    place_identity: tuple[str, ...]

    @property
    def dimensions(self) -> list[Table]:
        return list(dict.fromkeys(fk.dimension for fk in self.keys))

    def identity(self, dimension: Table) -> list[str]:
        """Return the natural key columns used to match incoming values to dimension rows."""
        return (
            list(self.place_identity) if dimension == DIM_LOCATION else dimension.values
        )


FULL_FEED_SPEC = FeedSpec(FOREIGN_KEYS, LOCATION_FK.values)
PARTIAL_FEED_SPEC = FeedSpec(
    (DATE_FK, LOCATION_FK, ATTACK_TYPE_FK, PRIMARY_GROUP_FK), PLACE_COLUMNS
)


def distinct_dimension_values(
    incidents: DataFrame, dimension: Table, feed_spec: FeedSpec = FULL_FEED_SPEC
) -> DataFrame:
    """Return a dimension's distinct incoming values with their first ``arrival`` and ``n_rows``.

    Attributes outside the natural key come from the first arrival. Role-playing dimensions are
    ordered by role first, then by arrival.
    """
    role_cols = [fk.values[0] for fk in feed_spec.keys if fk.dimension == dimension]
    if len(role_cols) > 1:
        return _distinct_across_roles(incidents, role_cols, dimension.values[0])
    natural_key = feed_spec.identity(dimension)
    attribute_cols = [name for name in dimension.values if name not in natural_key]
    return incidents.groupBy(*natural_key).agg(
        F.min("arrival").alias("arrival"),
        F.count("*").alias("n_rows"),
        *(F.min_by(name, "arrival").alias(name) for name in attribute_cols),
    )


def _distinct_across_roles(
    incidents: DataFrame, role_cols: Sequence[str], value_col: str
) -> DataFrame:
    first_arrival_by_role = [
        F.min(F.when(F.col("role") == role, F.col("arrival")))
        for role in range(len(role_cols))
    ]
    first_arrival = F.struct(
        F.min("role").alias("role"), F.coalesce(*first_arrival_by_role).alias("arrival")
    )
    return (
        incidents.select(
            "arrival", F.posexplode(F.array(*role_cols)).alias("role", value_col)
        )
        .where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(first_arrival.alias("arrival"), F.count("*").alias("n_rows"))
    )


def new_dimension_rows(
    incidents: DataFrame,
    dimension: Table,
    existing: DataFrame | None = None,
    feed_spec: FeedSpec = FULL_FEED_SPEC,
) -> DataFrame:
    """Return the dimension rows missing from ``existing``.

    Surrogate keys continue from the maximum existing id, in order of first arrival.
    """
    return _new_dimension_rows_with_counts(
        incidents, dimension, existing, feed_spec
    ).select(dimension.columns)


def _new_dimension_rows_with_counts(
    incidents: DataFrame,
    dimension: Table,
    existing: DataFrame | None,
    feed_spec: FeedSpec,
) -> DataFrame:
    values = distinct_dimension_values(incidents, dimension, feed_spec)
    if existing is None:
        return add_row_number(values, ["arrival"], dimension.key)
    natural_key = feed_spec.identity(dimension)
    existing_keys = existing.select(natural_key)
    if not fits_broadcast(existing_keys):
        existing_keys = existing_keys.distinct()
    new_values = skew_aware_join(
        values, existing_keys, natural_key, "left_anti", null_safe=True, balanced=True
    )
    return add_row_number_after_max(new_values, ["arrival"], dimension.key, existing)


@dataclass(frozen=True)
class DimensionUpdate:
    """The dimension rows added by a batch of incidents. ``stored`` is None on an initial load."""

    counted_members: dict[Table, DataFrame]
    stored: Star | None
    shape: FeedSpec

    @classmethod
    def of(
        cls,
        incidents: DataFrame,
        stored: Star | None = None,
        feed_spec: FeedSpec = FULL_FEED_SPEC,
    ) -> "DimensionUpdate":
        """Compute the new rows for each dimension, scanning ``incidents`` once per dimension."""

        def find_new_rows(dimension: Table) -> DataFrame:
            existing = stored[dimension] if stored else None
            return _new_dimension_rows_with_counts(
                incidents, dimension, existing, feed_spec
            )

        new_rows_with_counts = map_concurrently(
            incidents.sparkSession, find_new_rows, feed_spec.dimensions
        )
        return cls(new_rows_with_counts, stored, feed_spec)

    @property
    def additions(self) -> dict[Table, DataFrame]:
        """The new rows of each dimension."""
        return {
            table: df.select(table.columns)
            for table, df in self.counted_members.items()
        }

    def facts(self, incidents: DataFrame) -> DataFrame:
        """Build one fact row per incident, with nulls in columns that the feed does not populate.

        Date and location lookups are null-safe, so a date without a month still gets an id. A
        missing name gives a null foreign key.
        """
        resolved = incidents
        if sparse_fks := [fk for fk in self.shape.keys if fk in ADDITIONAL_GROUP_FKS]:
            # Most incidents have no additional groups and can skip these joins.
            is_multi_group = F.coalesce(
                *(fk.values[0] for fk in sparse_fks)
            ).isNotNull()
            multi_group = self._with_ids(
                incidents.where(is_multi_group), sparse_fks, incidents
            )
            resolved = multi_group.unionByName(
                incidents.where(~is_multi_group), allowMissingColumns=True
            )
        remaining_fks = [fk for fk in self.shape.keys if fk not in sparse_fks]
        return self._with_ids(resolved, remaining_fks, incidents).to(FACT_EVENTS.schema)

    def _with_ids(
        self, df: DataFrame, foreign_keys: list[ForeignKey], incidents: DataFrame
    ) -> DataFrame:
        joins = []
        for fk in foreign_keys:
            column_mapping = dict(zip(fk.dimension.values, fk.values))
            natural_key = [
                column_mapping[name] for name in self.shape.identity(fk.dimension)
            ]
            # On an initial load every value is new, so the new rows' counts identify the hot keys.
            has_counts = self.stored is None and fk not in ADDITIONAL_GROUP_FKS
            counts = self.counted_members[fk.dimension] if has_counts else None
            lookup = self._ids(fk, natural_key, incidents)
            hot_keys = HotKeys(df, natural_key, counts=counts)
            joins.append((fk, natural_key, lookup, hot_keys))
        # Run broadcast joins first so that the remaining joins shuffle ids instead of names.
        resolved = df
        for fk, natural_key, lookup, hot_keys in sorted(
            joins, key=lambda join: not fits_broadcast(join[2])
        ):
            resolved = skew_aware_join(
                resolved,
                lookup,
                natural_key,
                null_safe=len(natural_key) > 1,
                hot=hot_keys,
            )
            resolved = resolved.drop(*fk.values)
        return resolved

    def _ids(
        self, fk: ForeignKey, natural_key: list[str], incidents: DataFrame
    ) -> DataFrame:
        """Map each natural key to its new surrogate key, or to the lowest matching existing one."""
        new_ids = (
            Star(self.additions.__getitem__)
            .dimension(fk)
            .select(*natural_key, fk.column)
        )
        if self.stored is None:
            return new_ids
        existing = prefilter_by_keys(
            self.stored.dimension(fk), incidents, natural_key, null_safe=True
        )
        return new_ids.union(existing.groupBy(natural_key).agg(F.min(fk.column)))


def with_next_event_ids(incidents: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign event ids in arrival order, continuing from the maximum id in ``facts``."""
    return add_row_number_after_max(incidents, ["arrival"], "event_id", facts)


def filter_new_events(incidents: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the first arrival, and drop events already in ``facts``."""
    deduplicated = first_per_key(incidents, ["event_id"], ["arrival"])
    existing_ids = facts.select("event_id").distinct()
    return skew_aware_join(
        deduplicated, existing_ids, "event_id", "left_anti", balanced=True
    )
