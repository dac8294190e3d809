"""Export markers as GeoJSON for web maps and GIS tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.maps.markers import LAYERS, Layer
from tocsin.sources import files
from tocsin.sources.warehouse import open_star
from tocsin.workspace import map_concurrently, materialize, resolve_output_path


def to_geojson_features(markers: DataFrame) -> DataFrame:
    """Convert each marker to a Point feature with its non-coordinate columns as properties."""
    properties = ", ".join(markers.drop("lat", "lon").columns)
    return markers.selectExpr(
        "'Feature' AS type",
        "struct('Point' AS type, array(lon, lat) AS coordinates) AS geometry",
        f"struct({properties}) AS properties",
    )


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write one layer as a single FeatureCollection.

    Collecting to the driver is safe because a layer has at most one feature per country.
    """
    feature_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    sorted_rows = sorted(
        features.select("properties.marker_no", feature_json).collect()
    )
    serialized_features = ",\n".join(feature for _, feature in sorted_rows)
    document = (
        '{"type": "FeatureCollection", "features": [\n' + serialized_features + "\n]}\n"
    )
    files.write_text(features.sparkSession, path, document)


def export_marker_features(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each of the six map layers to ``<layer>.geojson``, optionally filtered by region."""
    star = open_star(spark, data_dir).in_places(region=region)
    export_dir = resolve_output_path(spark, output_dir, "marker_features")

    def export_layer(layer: Layer) -> DataFrame:
        features = materialize(to_geojson_features(layer.markers(star)))
        write_feature_collection(
            features, files.join(export_dir, f"{layer.name}.geojson")
        )
        return features

    return reduce(
        DataFrame.union, map_concurrently(spark, export_layer, LAYERS.values()).values()
    )
