"""Downsample events so they can be plotted as individual points."""

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.geo import is_plottable
from tocsin.operators.sampling import sample_per_group
from tocsin.schemas import COORDINATE_COLUMNS, DIM_LOCATION, LOCATION_FK
from tocsin.sources.warehouse import open_star


def sample_map_points(
    spark: SparkSession, data_dir: str, per_region: int = 200, seed: int = 0
) -> DataFrame:
    """Sample each region's plottable events uniformly. The result is independent of partitioning."""
    star = open_star(spark, data_dir).where(
        DIM_LOCATION, is_plottable(*COORDINATE_COLUMNS)
    )
    events = star.events("event_id", "nkill", inner=[LOCATION_FK])
    points = events.select("region_txt", "event_id", *COORDINATE_COLUMNS, "nkill")
    return sample_per_group(points, ["region_txt"], per_region, "region_events", seed)
