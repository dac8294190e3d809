"""The star schema as DataFrames, with fact-to-dimension joins."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.dates import try_make_date
from tocsin.functions.geo import has_known_location
from tocsin.functions.text import contains_phrase, fold_case, is_known
from tocsin.operators.skew import HotKeys, skew_aware_join
from tocsin.schemas import (
    DIM_DATE,
    DIM_GROUP,
    DIM_LOCATION,
    FACT_EVENTS,
    ADDITIONAL_GROUP_FKS,
    PLACE_COLUMNS,
    STAR_TABLES,
    ForeignKey,
    Table,
)


def place_filter(
    region: str | None = None, country: str | None = None, city: str | None = None
) -> Column:
    """Build a case-insensitive predicate for locations whose names contain all given phrases."""
    condition = F.lit(True)
    for column, phrase in zip(PLACE_COLUMNS, (region, country, city)):
        if phrase:
            condition &= contains_phrase([fold_case(column)], phrase)
    return condition


def explode_scope(summary: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    """Explode each of the ``scope_columns`` of an aggregated DataFrame.

    Scope columns are extra location columns, each an array of the report results a location belongs
    to. Facts are aggregated by the whole arrays first, which avoids exploding the fact table.
    """
    for column in scope_columns:
        summary = summary.withColumn(column, F.explode(column))
    return summary


class Star:
    """A star schema of one fact table and five dimensions, each loaded lazily.

    Methods that filter a table return a new ``Star``. With inner joins, filtering a dimension drops
    the facts that reference the removed rows.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = cache(load_table)
        self._hot_keys = cache(lambda column: HotKeys(self.facts, [column]))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def facts(self) -> DataFrame:
        return self[FACT_EVENTS]

    def tables(self) -> dict[Table, DataFrame]:
        """Return all six tables."""
        return {table: self[table] for table in STAR_TABLES}

    def replace(self, tables: Mapping[Table, DataFrame]) -> "Star":
        """Return a new ``Star`` with the given tables replaced."""
        return Star(lambda table: tables[table] if table in tables else self[table])

    def where(self, table: Table, condition: Column | str) -> "Star":
        """Return a new ``Star`` with one table filtered."""
        return self.replace({table: self[table].where(condition)})

    def in_places(
        self,
        region: str | None = None,
        country: str | None = None,
        city: str | None = None,
    ) -> "Star":
        """Keep only the locations that match ``place_filter``."""
        return self.where(DIM_LOCATION, place_filter(region, country, city))

    def with_real_dates(self) -> "Star":
        """Keep only valid calendar dates and add an ``event_date`` column."""
        dates = self[DIM_DATE].withColumn("event_date", try_make_date())
        return self.replace({DIM_DATE: dates.where("event_date IS NOT NULL")})

    def with_located_places(self) -> "Star":
        """Keep only the locations with usable coordinates."""
        return self.where(DIM_LOCATION, has_known_location())

    def with_named_groups(self) -> "Star":
        """Keep only the groups with a known name."""
        return self.where(DIM_GROUP, is_known("group_name"))

    def dimension(self, fk: ForeignKey) -> DataFrame:
        """Return the dimension that ``fk`` references, with columns renamed for the fact join."""
        renames = dict(zip(fk.dimension.columns, (fk.column, *fk.values)))
        return self[fk.dimension].withColumnsRenamed(renames)

    def attach(
        self, df: DataFrame, *foreign_keys: ForeignKey, how: str = "inner"
    ) -> DataFrame:
        """Join dimensions to a DataFrame with the same key skew as the fact table."""
        for fk in foreign_keys:
            hot_keys = self._hot_keys(fk.column)
            df = skew_aware_join(df, self.dimension(fk), fk.column, how, hot=hot_keys)
        return df

    def label(
        self, summary: DataFrame, *foreign_keys: ForeignKey, how: str = "inner"
    ) -> DataFrame:
        """Join dimensions to an aggregated DataFrame with few rows per key."""
        for fk in foreign_keys:
            summary = summary.join(self.dimension(fk), fk.column, how)
        return summary

    def events(
        self,
        *columns: str,
        inner: Sequence[ForeignKey] = (),
        left: Sequence[ForeignKey] = (),
    ) -> DataFrame:
        """Select fact columns and join dimension attributes. Only ``inner`` joins can drop rows."""
        facts = self.facts.select(*columns, *(fk.column for fk in (*inner, *left)))
        if sparse_fks := [fk for fk in left if fk in ADDITIONAL_GROUP_FKS]:
            # Most facts have no additional group, so they bypass these joins.
            is_multi_group = F.coalesce(*(fk.column for fk in sparse_fks)).isNotNull()
            multi_group_star = self.where(FACT_EVENTS, is_multi_group)
            joined = multi_group_star.attach(
                facts.where(is_multi_group), *sparse_fks, how="left"
            )
            facts = joined.unionByName(
                facts.where(~is_multi_group), allowMissingColumns=True
            )
        remaining_fks = [fk for fk in left if fk not in sparse_fks]
        return self.attach(self.attach(facts, *inner), *remaining_fks, how="left")

    def totals_by(self, fk: ForeignKey, *aggregates: Column) -> DataFrame:
        """Aggregate the facts by a foreign key, then join that dimension's attributes."""
        return self.label(self.facts.groupBy(fk.column).agg(*aggregates), fk)
