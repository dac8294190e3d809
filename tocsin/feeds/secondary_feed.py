"""Secondary feed ingestion. Records have descriptions but no id, region, coordinates or target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.cells import as_int, is_missing, fill_missing
from tocsin.functions.dates import FIRST_YEAR, date_parts, parse_short_date
from tocsin.schemas import COORDINATE_COLUMNS, SECONDARY_RAW, UNKNOWN
from tocsin.sources.sinks import publish_table
from tocsin.sources.tables import read_table
from tocsin.workspace import resolve_output_path

# (rejection reason, raw column, parsed column), in evaluation order.
_VALIDATION_CHECKS = (
    ("bad_date", "event_date", "day"),
    ("bad_injuries", "injuries", "nwound"),
    ("bad_fatalities", "fatalities", "nkill"),
)


def _parse_count(name: str) -> Column:
    return F.when(is_missing(name), 0).otherwise(as_int(name))


def validate(records: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Add the parsed ``day`` and casualty counts, and a rejection ``reason`` (null if valid)."""
    parsed = records.withColumns(
        {
            "day": parse_short_date("event_date", first_year),
            "nkill": _parse_count("fatalities"),
            "nwound": _parse_count("injuries"),
        }
    )
    failures = [
        F.when(F.isnull(parsed_col), reason)
        for reason, _, parsed_col in _VALIDATION_CHECKS
    ]
    return parsed.withColumn("reason", F.coalesce(*failures))


def accepted(validated: DataFrame) -> DataFrame:
    """Map valid records to the warehouse columns, preserving case and whitespace in text values."""
    return validated.where("reason IS NULL").select(
        "src_order",
        *date_parts("day"),
        F.lit(UNKNOWN).alias("region_txt"),
        fill_missing("country", UNKNOWN).alias("country_txt"),
        fill_missing("city", UNKNOWN).alias("city"),
        fill_missing("weapon", UNKNOWN).alias("attacktype_name"),
        fill_missing("perpetrator", UNKNOWN).alias("group_name"),
        "nkill",
        "nwound",
        fill_missing("description").alias("description"),
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid records with their raw columns, ``reason`` and the offending ``bad_value``."""
    bad_values = [
        F.when(F.col("reason") == reason, F.col(raw_col))
        for reason, raw_col, _ in _VALIDATION_CHECKS
    ]
    return validated.where("reason IS NOT NULL").select(
        *SECONDARY_RAW.columns, "reason", F.coalesce(*bad_values).alias("bad_value")
    )


def as_incidents(conformed: DataFrame) -> DataFrame:
    """Map accepted records to the incident schema, without assigning event ids."""
    null_coordinates = {name: F.lit(None).cast("double") for name in COORDINATE_COLUMNS}
    return conformed.withColumnRenamed("src_order", "arrival").withColumns(
        null_coordinates
    )


def conform_secondary(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the valid secondary feed records with types and defaults applied."""
    return accepted(validate(read_table(spark, data_dir, SECONDARY_RAW), first_year))


def quarantine_secondary_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid secondary feed records and return the rejection reason for each."""
    rejects = rejected(validate(read_table(spark, data_dir, SECONDARY_RAW)))
    quarantined = publish_table(
        rejects, resolve_output_path(spark, output_dir, "secondary_quarantine")
    )
    return quarantined.select("src_order", "reason", "bad_value")
