"""Text trimming, case folding, tokenization, phrase matching and formatting."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.schemas import UNKNOWN

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def strip(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a string column."""
    return F.btrim(name, F.lit(WHITE_SPACE))


def is_known(name: str) -> Column:
    """Check whether the value is neither null nor the ``UNKNOWN`` placeholder."""
    return F.expr(f"`{name}` IS NOT NULL AND `{name}` != '{UNKNOWN}'")


def normalize_name(name: str) -> Column:
    """Trim and lowercase a name for matching; null if it is empty or ``UNKNOWN``."""
    key = F.lower(strip(name))
    return F.when(~key.isin("", UNKNOWN.lower()), key)


def fold_case(text: Column | str) -> Column:
    """Lowercase each character independently of its context.

    Standard lowercasing expands a dotted capital I to two characters and maps sigma by its position
    in the word, either of which would break substring matching.
    """
    return F.replace(_lower(text), F.lit("ς"), F.lit("σ"))


def _lower(text: Column | str) -> Column:
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order; null for null input."""
    return F.regexp_extract_all(_lower(text), F.lit(WORD_PATTERN), 0)


def tokenize_query(query: str) -> list[str]:
    """Return the distinct tokens of a query, using the same tokenization as ``words``."""
    lowered = query.replace("İ", "i").lower()
    normalized = "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in lowered
    )
    return list(dict.fromkeys(normalized.split()))


def contains_phrase(folded_texts: Iterable[Column], phrase: str | None) -> Column:
    """Check whether any text column, already normalized with ``fold_case``, contains the phrase.

    In the phrase, ``%`` matches zero or more characters and ``_`` exactly one. All other
    characters, including backslash, are literal. A None or empty phrase matches every row.
    """
    if not phrase:
        return F.lit(True)
    folded_phrase = phrase.replace("İ", "i").lower().replace("ς", "σ")
    return reduce(or_, (_contains(text, folded_phrase) for text in folded_texts))


def _contains(text: Column, phrase: str) -> Column:
    literals = re.split("[%_]", phrase)
    conditions = [text.contains(literal) for literal in literals if literal]
    if len(literals) > 1:
        # Matching each segment at its earliest occurrence is always sufficient, so atomic groups
        # are safe and keep matching linear in the text length for any number of wildcards.
        segments = (
            "".join("." if char == "_" else rf"\x{{{ord(char):x}}}" for char in segment)
            for segment in phrase.split("%")
        )
        conditions.append(
            text.rlike(r"(?s)\A" + "".join(f"(?>.*?{part})" for part in segments))
        )
    return reduce(and_, conditions)


def shown(value: Column | str) -> Column:
    """Cast a value to a display string, rendering null as "None"."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit("None"))


def fill_template(template: str, *values: Column | str) -> Column:
    """Replace each ``%s`` in the template with the next value, formatted by ``shown``."""
    return F.format_string(template, *map(shown, values))


def format_two_decimals(name: str) -> Column:
    """Format a number with exactly two decimal places and no thousands separator.

    Half-even rounding is applied to the decimal representation, so 2.675 becomes 2.68.
    """
    digits = f"format_number(bround(abs(`{name}`), 2), '0.00')"
    return F.expr(f"concat(if(`{name}` < 0, '-', ''), {digits})")
