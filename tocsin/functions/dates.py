"""Parsing and conversion of the date formats used by the feeds and the warehouse."""

import datetime
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pivot year: two-digit years resolve to the 100-year window starting here.
FIRST_YEAR = 1969
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def read_date(argument: datetime.date | str | None) -> datetime.date | None:
    """Parse a user-supplied year-month-day date, with optional zero padding.

    Return None for empty input and raise ``ValueError`` for an invalid date.
    """
    if not isinstance(argument, str) or not argument:
        return argument or None
    parts = re.fullmatch(r"([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})", argument)
    if parts is None:
        raise ValueError(f"{argument!r} is not written like 2015-01-31.")
    try:
        return datetime.date(*map(int, parts.groups()))
    except ValueError as error:
        raise ValueError(f"{argument!r} is no real date.") from error


def try_make_date(
    year: Column | str = "iyear",
    month: Column | str = "imonth",
    day: Column | str = "iday",
) -> Column:
    """Build a date from its parts; null if the date is invalid or the year is outside 1-9999."""
    year = F.col(year) if isinstance(year, str) else year
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("date"))


def parse_short_date(name: str, first_year: int = FIRST_YEAR) -> Column:
    """Strictly parse a date like 9-Feb-70, with a case-insensitive month; null if invalid."""
    day = F.substring_index(name, "-", 1).try_cast("int")
    month_name = F.translate(F.substring(name, -6, 3), ascii_uppercase, ascii_lowercase)
    month = F.find_in_set(month_name, F.lit(",".join(MONTHS)))
    year = (
        F.pmod(F.substring(name, -2, 2).try_cast("int") - first_year, 100) + first_year
    )
    well_formed = F.col(name).rlike(r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z")
    return F.when(well_formed, try_make_date(year, month, day))


def parse_iso_date(name: str) -> Column:
    """Strictly parse a date like 2022-12-05 or 2022-12-5; null if invalid."""
    column = F.col(name)
    return F.when(
        column.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        column.try_cast("date"),
    )


def date_parts(date: Column | str) -> list[Column]:
    """Split a date into ``iyear``, ``imonth`` and ``iday`` columns."""
    return [
        F.year(date).alias("iyear"),
        F.month(date).alias("imonth"),
        F.day(date).alias("iday"),
    ]


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
