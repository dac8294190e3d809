"""Coordinate validation and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both non-null and in range."""
    return F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180")


def has_known_location() -> Column:
    """Check for valid coordinates other than (0, 0), which the feeds use for unknown locations."""
    return has_valid_coordinates() & F.expr("latitude != 0 OR longitude != 0")


def is_plottable(latitude: str, longitude: str, keep_zero: bool = False) -> Column:
    """Check whether both coordinates are non-null and, unless ``keep_zero`` is set, non-zero."""
    predicate = "IS NOT NULL" if keep_zero else "!= 0"
    return F.expr(f"`{latitude}` {predicate} AND `{longitude}` {predicate}")


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the grid indices ``cell_row`` and ``cell_col``.

    Rows start at the South Pole and columns at longitude -180. Longitude 180 wraps to column 0.
    """
    row = F.floor((F.col("latitude") + 90) * cells_per_degree)
    column = F.floor((F.col("longitude") + 180) * cells_per_degree) % (
        360 * cells_per_degree
    )
    return [row.cast("int").alias("cell_row"), column.cast("int").alias("cell_col")]


def to_cartesian() -> dict[str, Column]:
    """Convert coordinates to Earth-centred ``x``, ``y`` and ``z`` in km.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    # Unlike cos(latitude), this is exactly 0 at a pole, so all longitudes there map to one point.
    axis_distance = F.expr("sin(radians(90 - abs(latitude)))") * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(F.radians("longitude")),
        "y": axis_distance * F.sin(F.radians("longitude")),
        "z": F.sin(F.radians("latitude")) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return F.asin(chord / (2 * EARTH_RADIUS_KM)) * (2 * EARTH_RADIUS_KM)
