"""Detect personal data (PII) by parsing the text around anchor matches.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and
keywords such as "IBAN". At each anchor, a small parser finds the boundaries of the value and
validates it. Parsers never rescan text they have consumed, so runtime is linear even for texts
full of partial matches. No shuffle is required.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.rows import SPANS_SCHEMA
from tocsin.llm.texts import apply_text_udf

# Pattern kinds are detected by format alone; context kinds need an adjacent URL scheme or keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")
CONTEXT_KINDS = (
    "spelled_email",
    "local_phone",
    "url_account",
    "iban",
    "ssn",
    "account",
)
KINDS = PATTERN_KINDS + CONTEXT_KINDS

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_MAILBOX_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")

# Patterns that can follow an anchor. They are only matched at a fixed offset in lowercased text.
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_DIGITS = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE_DIGITS = re.compile(r"\(?[0-9][ ().0-9-]+[0-9]")
_URL_USER = re.compile(r"[a-z0-9._~%!$&'*+,;=:-]++(?=@[a-z0-9])")
_KEYWORD_SEPARATOR = re.compile(r"(?:[ _-]?(?:number|no|nr|id))?[ \t.:=#\"']{1,4}")
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)


class ParseResult(NamedTuple):
    """The span consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    is_valid: bool


# Parser arguments: the text, the anchor's start and end offsets (``left``, ``right``), and the end
# offset of the parser's previous match (``floor``).
Parser = Callable[[str, int, int, int], ParseResult | None]


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _find_mailbox_start(text: str, end: int, floor: int) -> int:
    while end > floor and text[end - 1] in _MAILBOX_CHARACTERS:
        end -= 1
    return end


def _parse_email(text: str, left: int, right: int, floor: int) -> ParseResult | None:
    start = _find_mailbox_start(text, left, floor)
    domain = _DOMAIN.match(text, right)
    return ParseResult(start, domain.end(), True) if domain and start < left else None


def _parse_obfuscated_email(
    text: str, left: int, right: int, floor: int
) -> ParseResult | None:
    end = left - text.endswith(" ", 0, left)
    start = _find_mailbox_start(text, end, floor)
    domain = _OBFUSCATED_DOMAIN.match(text, right)
    return ParseResult(start, domain.end(), True) if domain and start < end else None


def _parse_ip(text: str, left: int, right: int, floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, left)
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    in_range = all(len(octet) == 3 and octet <= "255" for octet in octets)
    return ParseResult(*match.span(), len(octets) == 4 and in_range)


def _parse_card(text: str, left: int, right: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, left)
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 12 <= len(digits) <= 19 and _passes_luhn(digits))


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, left: int, right: int, floor: int) -> ParseResult | None:
    match = _PHONE_DIGITS.match(text, right)
    return match and ParseResult(
        left, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_account(
    text: str, left: int, right: int, floor: int
) -> ParseResult | None:
    match = _URL_USER.match(text, right)
    return match and ParseResult(*match.span(), text[left - 1 : left].isalnum())


def _match_after_keyword(
    pattern: re.Pattern, text: str, left: int, right: int
) -> re.Match | None:
    """Match ``pattern`` after a keyword, unless the keyword is part of a longer word."""
    separator = (
        None
        if text[left - 1 : left].isalnum()
        else _KEYWORD_SEPARATOR.match(text, right)
    )
    return separator and pattern.match(text, separator.end())


def _parse_local_phone(
    text: str, left: int, right: int, floor: int
) -> ParseResult | None:
    match = _match_after_keyword(_LOCAL_PHONE_DIGITS, text, left, right)
    return match and ParseResult(
        *match.span(), 7 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_iban(text: str, left: int, right: int, floor: int) -> ParseResult | None:
    """Parse an IBAN, using the checksum to find its end because its groups can resemble words."""
    match = _match_after_keyword(_IBAN, text, left, right)
    for end in range(match.end(), match.start(), -1) if match else ():
        iban = text[match.start() : end].replace(" ", "")
        if (
            len(iban) >= 15
            and text[end - 1] != " "
            and not text[end : end + 1].isalnum()
        ):
            digits = "".join(
                str(int(character, 36)) for character in iban[4:] + iban[:4]
            )
            if int(digits) % 97 == 1:
                return ParseResult(match.start(), end, True)
    return None


def _parse_ssn(text: str, left: int, right: int, floor: int) -> ParseResult | None:
    match = _match_after_keyword(_SSN, text, left, right)
    return match and ParseResult(*match.span(), True)


def _parse_account(text: str, left: int, right: int, floor: int) -> ParseResult | None:
    match = _match_after_keyword(_GROUPED_DIGITS, text, left, right)
    return match and ParseResult(
        *match.span(), 6 <= len(_extract_digits(match[0])) <= 20
    )


# Maps each kind to its parser and the anchors that trigger it.
_PARSERS: dict[str, tuple[Parser, tuple[str, ...]]] = {
    "email": (_parse_email, ("@",)),
    "ip": (_parse_ip, tuple(string.digits)),
    "card": (_parse_card, tuple(string.digits)),
    "phone": (_parse_phone, ("+",)),
    "spelled_email": (_parse_obfuscated_email, ("[at]", "(at)")),
    "local_phone": (_parse_local_phone, ("tel", "telephone", "phone", "mobile", "fax")),
    "url_account": (_parse_url_account, ("://",)),
    "iban": (_parse_iban, ("iban",)),
    "ssn": (_parse_ssn, ("ssn", "social security")),
    "account": (_parse_account, ("account", "acct")),
}


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (parser, anchors) in _PARSERS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    # Replace each non-ASCII code point with a single "?" to preserve offsets.
    text = text.encode("ascii", "replace").lower().decode()
    consumed_until = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (length, parsers) in automaton.iter(text):
        left = last_index + 1 - length
        for kind, parser in parsers:
            if left >= consumed_until[kind] and (
                result := parser(text, left, last_index + 1, consumed_until[kind])
            ):
                consumed_until[kind] = result.end
                if result.is_valid:
                    spans.append((kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_text(automaton: ahocorasick.Automaton, text: str) -> str:
    parts, masked_until = [], 0
    for kind, start, end in _find_spans(automaton, text):
        if start >= masked_until:
            parts += [text[masked_until:start], f"<{kind}>"]
        masked_until = max(masked_until, end)
    return "".join([*parts, text[masked_until:]])


def _scan_texts(read: Callable, result_type: pa.DataType, texts: pa.Array) -> pa.Array:
    automaton = _build_anchor_automaton()
    return pa.array([read(automaton, text) for text in texts.to_pylist()], result_type)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then by ``KINDS`` order, and can only overlap if their kinds differ. Values that fail validation
    are skipped entirely. Null and empty texts have no spans, and long texts are not truncated.
    Duplicate rows get identical spans, and empty input produces empty output. Other columns pass
    through unchanged, except that an existing ``spans`` column is overwritten.
    """
    scan_batch = partial(_scan_texts, _find_spans, _SPANS_ARROW_TYPE)
    return docs.withColumn(
        "spans", apply_text_udf(scan_batch, SPANS_SCHEMA, F.col("text"))
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``, merging overlaps and preserving nulls."""
    masked_text = apply_text_udf(
        partial(_scan_texts, _mask_text, pa.string()), "string", F.col("text")
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked_text))
