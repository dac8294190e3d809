"""Column expressions for parsing the raw string fields of the CSV feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.text import strip

# Missing-value markers in the CSV feeds, matched against the whole field without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

# Stricter than a cast, which also accepts "1d", "inf" and hexadecimal.
_NUMERIC_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def is_missing(name: str) -> Column:
    """Check whether the value is null, empty or a missing-value marker."""
    return F.expr(f"`{name}` IS NULL OR `{name}` IN ({_MISSING_MARKERS_SQL})")


def fill_missing(name: str, default: str | None = None) -> Column:
    """Replace missing values with ``default``."""
    return F.when(is_missing(name), default).otherwise(F.col(name))


def strip_or_default(name: str, default: str | None = None) -> Column:
    """Trim the value, or return ``default`` if it is missing.

    The missing check runs before trimming, so a whitespace-only value becomes an empty string.
    """
    return F.when(is_missing(name), default).otherwise(strip(name))


def is_numeral(name: str) -> Column:
    """Check for ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return F.col(name).rlike(_NUMERIC_PATTERN)


def as_double(name: str) -> Column:
    """Parse a numeric string as a double, returning null if invalid."""
    return F.when(is_numeral(name), F.col(name).try_cast("double"))


def as_int(name: str) -> Column:
    """Parse a numeric string as an int, truncating toward zero; null if invalid or on overflow."""
    return as_double(name).try_cast("int")


def parse_id(name: str) -> Column:
    """Parse an integer string as a bigint at full precision; null if invalid or on overflow."""
    column = F.col(name)
    return F.when(column.rlike(_INTEGER_PATTERN), column.try_cast("bigint"))
