"""The main feed: wide incident records with publisher ids, coordinates and up to three groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.cells import as_double, as_int, strip_or_default
from tocsin.functions.geo import has_valid_coordinates
from tocsin.schemas import (
    COORDINATE_COLUMNS,
    CASUALTY_COLUMNS,
    DATE_PART_COLUMNS,
    INCIDENTS_RAW,
    PLACE_COLUMNS,
    GROUP_NAME_COLUMNS,
    UNKNOWN,
)
from tocsin.sources.csv_files import publish_csv, require_columns
from tocsin.sources.tables import read_feed, table_path
from tocsin.workspace import resolve_output_path

NO_GROUP = "None"
GROUP_COLUMNS = ("gname", "gname2", "gname3")
NUMERIC_COLUMNS = DATE_PART_COLUMNS + COORDINATE_COLUMNS + CASUALTY_COLUMNS

# Default for missing values in each text column.
TEXT_DEFAULTS = {
    "region_txt": UNKNOWN,
    "country_txt": UNKNOWN,
    "city": UNKNOWN,
    "attacktype1_txt": UNKNOWN,
    "targtype1_txt": UNKNOWN,
    "gname": UNKNOWN,
    "gname2": NO_GROUP,
    "gname3": NO_GROUP,
}


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's raw table, failing if a required column is missing.

    Reading with a declared schema alone would silently fill a missing column with nulls.
    """
    require_columns(
        spark.read.parquet(table_path(data_dir, INCIDENTS_RAW)), INCIDENTS_RAW.columns
    )
    return read_feed(spark, data_dir, INCIDENTS_RAW)


def project_columns(records: DataFrame) -> DataFrame:
    """Select the columns required by the warehouse, failing if any is missing."""
    require_columns(records, INCIDENTS_RAW.columns)
    return records.select(INCIDENTS_RAW.columns)


def coerce_numeric(records: DataFrame) -> DataFrame:
    """Cast date parts, counts and coordinates to numeric types; unparseable values become null."""
    parsers = {
        name: as_double if name in COORDINATE_COLUMNS else as_int
        for name in NUMERIC_COLUMNS
    }
    return records.withColumns({name: parse(name) for name, parse in parsers.items()})


def fill_measures(records: DataFrame) -> DataFrame:
    """Fill null casualty counts with 0."""
    return records.fillna(0, list(CASUALTY_COLUMNS))


def fill_trim_text(records: DataFrame) -> DataFrame:
    """Fill missing text values with their defaults and trim the rest."""
    return records.withColumns(
        {
            name: strip_or_default(name, default)
            for name, default in TEXT_DEFAULTS.items()
        }
    )


def filter_valid_coordinates(records: DataFrame) -> DataFrame:
    """Drop records without valid coordinates. Expects coordinates already cast to numbers."""
    return records.where(has_valid_coordinates())


def _cast_and_fill_defaults(records: DataFrame) -> DataFrame:
    return (
        records.transform(coerce_numeric)
        .transform(fill_measures)
        .transform(fill_trim_text)
    )


def clean(records: DataFrame) -> DataFrame:
    """Cast types, fill defaults and drop records with invalid coordinates, without a shuffle.

    Duplicates, null ids and invalid dates are retained.
    """
    return filter_valid_coordinates(_cast_and_fill_defaults(project_columns(records)))


def validate(records: DataFrame) -> DataFrame:
    """Apply the ``clean`` rules, flagging invalid records instead of dropping them.

    The ``rejected`` column holds each invalid record's raw values and rejection reason. Load jobs
    materialize this result so that the feed is scanned only once.
    """
    rejection_struct = F.struct(
        *INCIDENTS_RAW.columns, F.lit("bad_coordinates").alias("reason")
    )
    typed = _cast_and_fill_defaults(
        project_columns(records).withColumn("rejected", rejection_struct)
    )
    return typed.withColumn(
        "rejected", F.when(has_valid_coordinates(), None).otherwise(F.col("rejected"))
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their raw values and rejection ``reason``."""
    return validated.where("rejected IS NOT NULL").select("rejected.*")


def to_incidents(cleaned: DataFrame) -> DataFrame:
    """Map cleaned records to the common incident schema."""
    return cleaned.selectExpr(
        "src_order AS arrival",
        "eventid AS event_id",
        *DATE_PART_COLUMNS,
        *PLACE_COLUMNS,
        *COORDINATE_COLUMNS,
        "attacktype1_txt AS attacktype_name",
        "targtype1_txt AS targettype_name",
        *(
            f"nullif({raw_col}, '{NO_GROUP}') AS {alias}"
            for raw_col, alias in zip(GROUP_COLUMNS, GROUP_NAME_COLUMNS)
        ),
        *CASUALTY_COLUMNS,
    )


def clean_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the main feed and write the result as CSV with a header row."""
    cleaned = clean(read_records(spark, data_dir))
    published = publish_csv(
        cleaned, resolve_output_path(spark, output_dir, "clean_incidents")
    )
    # Cleaned text is never null, so any null read back from the CSV was an empty string.
    return published.fillna("", list(TEXT_DEFAULTS))
