"""Geospatial event concentration reports. All exclude locations without usable coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.geo import grid_cell
from tocsin.functions.measures import total, totals
from tocsin.operators.graph import connected_components
from tocsin.operators.medians import geometric_medians
from tocsin.operators.proximity import count_recent_within
from tocsin.schemas import COORDINATE_COLUMNS, DATE_FK, LOCATION_FK, PRIMARY_GROUP_FK
from tocsin.sources.warehouse import open_star
from tocsin.workspace import materialize


def incident_hotspots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4, min_events: int = 5
) -> DataFrame:
    """Find connected components of grid cells with at least ``min_events`` events each.

    Cells are adjacent if they share a side or corner, including across the antimeridian. Each
    hotspot is identified by its lowest-indexed cell.
    """
    grid_width = 360 * cells_per_degree
    dense_cells = materialize(
        open_star(spark, data_dir)
        .with_located_places()
        .totals_by(LOCATION_FK, F.count("*").alias("n_events"), total("nkill"))
        .groupBy(*grid_cell(cells_per_degree))
        .agg(*totals("n_events", "nkill"))
        .where(F.col("n_events") >= min_events)
        .withColumn("node", F.expr(f"bigint(cell_row) * {grid_width} + cell_col"))
    )
    neighbour_ids_sql = ", ".join(
        f"bigint(cell_row + {row_offset}) * {grid_width} + pmod(cell_col + {col_offset}, {grid_width})"
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    )
    edges = dense_cells.selectExpr(
        "node", f"explode(array({neighbour_ids_sql})) AS neighbour"
    ).join(dense_cells.selectExpr("node AS neighbour"), "neighbour", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            *(F.min_by(name, "node").alias(name) for name in ("cell_row", "cell_col")),
            F.count("*").alias("n_cells"),
            *totals("n_events", "nkill"),
        )
        .drop("component")
    )


def near_repeat_counts(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0, days: int = 14
) -> DataFrame:
    """Count nearby events in the preceding ``days`` days for each location and date with events."""
    star = open_star(spark, data_dir).with_real_dates().with_located_places()
    daily_counts = (
        star.events("location_id", inner=[DATE_FK])
        .groupBy("location_id", "event_date")
        .agg(F.count("*").alias("n_events"))
    )
    with_coordinates = star.label(daily_counts, LOCATION_FK).select(
        *daily_counts.columns, *COORDINATE_COLUMNS
    )
    return count_recent_within(with_coordinates, radius_km, days, "n_prior")


def group_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each named group's event locations.

    The median is robust to outliers and accurate to within 1% in mean distance. As with centroids,
    latitude and longitude are treated as planar coordinates.
    """
    star = open_star(spark, data_dir).with_named_groups().with_located_places()
    points = (
        star.events(inner=[PRIMARY_GROUP_FK, LOCATION_FK])
        .groupBy(
            "group_name", F.col("latitude").alias("x"), F.col("longitude").alias("y")
        )
        .agg(F.count("*").alias("weight"))
    )
    return geometric_medians(points, "group_name").selectExpr(
        "group_name",
        "weight AS n_events",
        "centre_x AS centre_lat",
        "centre_y AS centre_lon",
        "mean_distance",
    )
