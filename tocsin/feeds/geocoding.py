"""Geocoding of place names using a gazetteer of cached geocoder results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.skew import skew_aware_join
from tocsin.schemas import COORDINATE_COLUMNS


def select_best_candidates(
    gazetteer: DataFrame, place_col: str = "place_name"
) -> DataFrame:
    """Return ``lat`` and ``lng`` of each place's best candidate: lowest rank, then lat and lng."""
    return (
        gazetteer.groupBy(F.col("place_name").alias(place_col))
        .agg(F.min(F.struct("candidate_rank", "lat", "lng")).alias("best"))
        .select(place_col, "best.lat", "best.lng")
    )


def geocode(
    df: DataFrame, gazetteer: DataFrame, place_col: str, balanced: bool = False
) -> DataFrame:
    """Set ``latitude`` and ``longitude`` by exact match on ``place_col``; null if unmatched.

    ``balanced`` is passed through to ``skew_aware_join``.
    """
    candidates = select_best_candidates(gazetteer, place_col)
    joined = skew_aware_join(
        df.drop(*COORDINATE_COLUMNS), candidates, place_col, balanced=balanced
    )
    return joined.withColumnsRenamed({"lat": "latitude", "lng": "longitude"})
