"""Marker tables for six analyses, with a shared schema that any map tool can render.

Markers are numbered before those with unusable coordinates are dropped, so numbers may have gaps.
Only circles have a radius. Names in popups are not escaped, so clients that render them as HTML
should sanitize them.

Each layer is built from a star schema. ``scope`` lists the location columns to partition by, with
one set of markers per partition. ``keep_zero`` retains markers with a latitude or longitude of 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.analytics.casualties import severity_sort_order, compute_country_severity
from tocsin.analytics.diversity import rank_by_group_diversity
from tocsin.analytics.groups import rank_most_active_groups
from tocsin.analytics.targets import compute_regional_target_centroids
from tocsin.analytics.trends import change_sort_order, compute_mean_yearly_change
from tocsin.functions.geo import is_plottable
from tocsin.functions.text import fill_template, format_two_decimals
from tocsin.operators.ranking import asc_nulls_last_keys, top_per_group
from tocsin.operators.star import Star
from tocsin.sources.sinks import publish_table
from tocsin.sources.warehouse import open_star
from tocsin.workspace import resolve_output_path

MARKER_SCHEMA = (
    "layer string, marker_no int, lat double, lon double, "
    "kind string, color string, radius double, popup string"
)
MAX_PINS = 20
GROUPS_PER_POPUP = 5
MIN_RADIUS, MAX_RADIUS = 5, 20
SEVERITY_PER_RADIUS = 10


def _number_markers(
    locations: DataFrame, scope: Sequence[str], sort_keys: Sequence[Column]
) -> DataFrame:
    """Add ``marker_no``. With one row per country or region, the input is small enough for a window."""
    window = Window.partitionBy(*scope).orderBy(*sort_keys)
    return locations.withColumn("marker_no", F.row_number().over(window))


def _build_severity_circles(star: Star, scope: Sequence[str]) -> DataFrame:
    countries = compute_country_severity(star, scope).where("avg_severity IS NOT NULL")
    radius = f"greatest({MIN_RADIUS}, least({MAX_RADIUS}, avg_severity / {SEVERITY_PER_RADIUS}))"
    popup = fill_template(
        "Region: %s, Avg Casualties: %s",
        "country_txt",
        format_two_decimals("avg_severity"),
    )
    return _number_markers(countries, scope, severity_sort_order()).withColumns(
        {
            "kind": F.lit("circle"),
            "color": F.lit("red"),
            "radius": F.expr(radius),
            "popup": popup,
        }
    )


def _build_pins(df: DataFrame, color: Column | str, popup: Column) -> DataFrame:
    null_radius = F.lit(None).cast("double")
    return df.withColumns(
        {
            "kind": F.lit("pin"),
            "color": F.lit(color),
            "radius": null_radius,
            "popup": popup,
        }
    )


def _build_change_pins(star: Star, scope: Sequence[str]) -> DataFrame:
    # Round so that floating-point error does not affect the color or sort order.
    regions = compute_mean_yearly_change(star, scope).withColumn(
        "avg_change", F.round("avg_change", 9)
    )
    return _build_pins(
        _number_markers(regions, scope, change_sort_order()),
        F.expr("if(avg_change > 0, 'green', 'blue')"),
        fill_template(
            "Region: %s<br>Avg change: %s%%",
            "region_txt",
            format_two_decimals("avg_change"),
        ),
    )


def _build_active_group_pins(star: Star, scope: Sequence[str]) -> DataFrame:
    popup_line = fill_template("%s: %s events", "group_name", "event_count").alias(
        "line"
    )
    top_group_columns = ("group_name", "event_count", "avg_lat", "avg_lon")
    regions = (
        rank_most_active_groups(star, GROUPS_PER_POPUP, scope)
        .groupBy(*scope, "region_txt")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", popup_line))).alias("ranking"),
            *(F.min_by(name, "rank").alias(name) for name in top_group_columns),
        )
    )
    popup = fill_template(
        f"Region: %s<br>Top Group: %s (%s events)<br><b>Top {GROUPS_PER_POPUP} Groups:</b><br>%s",
        "region_txt",
        "group_name",
        "event_count",
        F.array_join("ranking.line", "<br>"),
    )
    return _build_pins(
        _number_markers(regions, scope, asc_nulls_last_keys("region_txt")), "red", popup
    )


def _build_target_pins(star: Star, scope: Sequence[str]) -> DataFrame:
    key_columns = ("region_txt", "targettype_name", "group_name")
    centroids = compute_regional_target_centroids(star, scope)
    top_centroids = top_per_group(
        centroids, scope, asc_nulls_last_keys(*key_columns), MAX_PINS, "marker_no"
    )
    return _build_pins(
        top_centroids,
        "blue",
        fill_template("Region: %s<br>Target: %s<br>Group: %s", *key_columns),
    )


def _make_diversity_pin_builder(
    column: str, label: str, color: str
) -> Callable[[Star, Sequence[str]], DataFrame]:
    def build_diversity_pins(star: Star, scope: Sequence[str]) -> DataFrame:
        popup = fill_template(
            f"Region: %s<br>{label}: %s<br>Unique Groups: %s<br><b>Groups:</b><br>%s",
            "region_txt",
            column,
            "unique_group_count",
            F.array_join("group_names", "<br>"),
        )
        ranked_pairs = rank_by_group_diversity(star, column, MAX_PINS, scope)
        return _build_pins(
            ranked_pairs.withColumnRenamed("rank", "marker_no"), color, popup
        )

    return build_diversity_pins


@dataclass(frozen=True)
class Layer:
    """A map layer definition, including the form fields it supports."""

    name: str
    draw: Callable[[Star, Sequence[str]], DataFrame]
    filters: tuple[str, ...] = ("region",)
    takes_top_n: bool = False
    always_keeps_zero: bool = False

    def markers(
        self, star: Star, scope: Sequence[str] = (), keep_zero: bool = False
    ) -> DataFrame:
        """Build the layer's markers, dropping those that cannot be plotted."""
        plottable = is_plottable(
            "avg_lat", "avg_lon", keep_zero or self.always_keeps_zero
        )
        return (
            self.draw(star, scope)
            .where(plottable)
            .selectExpr(
                *scope,
                f"'{self.name}' AS layer",
                "marker_no",
                "avg_lat AS lat",
                "avg_lon AS lon",
                "kind",
                "color",
                "radius",
                "popup",
            )
        )

    def publish(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        keep_zero: bool = False,
    ) -> DataFrame:
        """Write markers for the entire warehouse, overwriting this layer's previous output."""
        markers = self.markers(open_star(spark, data_dir), keep_zero=keep_zero)
        return publish_table(
            markers, resolve_output_path(spark, output_dir, f"markers/{self.name}")
        )


SEVERITY_LAYER = Layer(
    "avg_casualties_per_region", _build_severity_circles, takes_top_n=True
)
YEARLY_CHANGE_LAYER = Layer(
    "yearly_change_per_region", _build_change_pins, takes_top_n=True
)
ACTIVE_GROUPS_LAYER = Layer(
    "most_active_groups_by_region", _build_active_group_pins, always_keeps_zero=True
)
GROUP_TARGETS_LAYER = Layer(
    "groups_with_same_targets_in_region", _build_target_pins, ("region", "city")
)
UNIQUE_GROUPS_LAYER = Layer(
    "regions_with_most_unique_groups",
    _make_diversity_pin_builder("attacktype_name", "Attack Type", "purple"),
    ("region", "city"),
)
GROUP_DIVERSITY_LAYER = Layer(
    "regions_with_high_group_diversity",
    _make_diversity_pin_builder("country_txt", "Country", "orange"),
    ("region", "country", "city"),
)
_ALL_LAYERS = (
    SEVERITY_LAYER,
    YEARLY_CHANGE_LAYER,
    ACTIVE_GROUPS_LAYER,
    GROUP_TARGETS_LAYER,
    UNIQUE_GROUPS_LAYER,
    GROUP_DIVERSITY_LAYER,
)
LAYERS = {layer.name: layer for layer in _ALL_LAYERS}


def markers_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Publish a map layer with a red circle per country, sized by mean event severity."""
    return SEVERITY_LAYER.publish(spark, data_dir, output_dir, keep_zero)


def markers_yearly_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Publish a map layer with a pin per region: green if events rose on average, otherwise blue."""
    return YEARLY_CHANGE_LAYER.publish(spark, data_dir, output_dir, keep_zero)


def markers_active_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a map layer with a pin at each region's most active group, listing the top five."""
    return ACTIVE_GROUPS_LAYER.publish(spark, data_dir, output_dir)


def markers_group_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Publish a map layer with pins for the first 20 (region, target type, group) combinations."""
    return GROUP_TARGETS_LAYER.publish(spark, data_dir, output_dir, keep_zero)


def markers_unique_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Publish a map layer with pins for the 20 (region, attack type) pairs with the most groups."""
    return UNIQUE_GROUPS_LAYER.publish(spark, data_dir, output_dir, keep_zero)


def markers_group_diversity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Publish a map layer with pins for the top 20 countries by number of active groups."""
    return GROUP_DIVERSITY_LAYER.publish(spark, data_dir, output_dir, keep_zero)
