"""Event totals on nested map grids, for zoomable heat maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.geo import grid_cell, has_valid_coordinates
from tocsin.functions.measures import totals
from tocsin.schemas import CASUALTY_COLUMNS, DIM_LOCATION, LOCATION_FK
from tocsin.sources.warehouse import open_star

FINEST_CELLS_PER_DEGREE = 8
# Cell side lengths at zoom levels 0, 1 and 2, in finest-grid cells (8, 1 and 0.125 degrees).
CELL_SIZES = (64, 8, 1)


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and casualties per cell at three zoom levels by rolling up the finest grid."""
    sums = totals("n_events", *CASUALTY_COLUMNS)
    finest_grid = (
        open_star(spark, data_dir)
        .where(DIM_LOCATION, has_valid_coordinates())
        .totals_by(
            LOCATION_FK, F.count("*").alias("n_events"), *totals(*CASUALTY_COLUMNS)
        )
        .select(*grid_cell(FINEST_CELLS_PER_DEGREE), "n_events", *CASUALTY_COLUMNS)
    )
    cell_keys = [
        F.expr(f"int({name} div side) AS {name}") for name in ("cell_row", "cell_col")
    ]
    cells_by_zoom = finest_grid.select(
        "*", F.posexplode(F.lit(list(CELL_SIZES))).alias("zoom", "side")
    )
    return cells_by_zoom.groupBy("zoom", *cell_keys).agg(*sums)
