"""Test that PII anchor expansion matches a full regex search, and that context cues find more.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re

from tests.comparison import assert_same_rows
from tests.llm.brute_force import read_sample_rows
from tocsin.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    mask_personal_data,
)
from tocsin.llm.queries import personal_data_report


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_patterns(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(table, texts):
    rows = sorted(find_personal_data(table(enumerate(texts))).collect())
    return [list(map(tuple, row.spans)) for row in rows]


def test_spans_match_regex_on_random_near_misses(table):
    rng = random.Random(1)
    parts = "a B @ . - + % ( ) 0 1 7 25 256 007 1.2 .3.4 x@y.z +49 555 4111 İ 😀 ٣ 000000".split()
    texts = [
        "".join(rng.choices([*parts, " ", "\n"], k=rng.randint(1, 40)))
        for _ in range(5000)
    ]
    pattern_spans = [
        [span for span in spans if span[0] in PATTERNS]
        for spans in detect_spans(table, texts)
    ]
    assert pattern_spans == list(map(by_patterns, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == set(PATTERN_KINDS)


def test_detects_pii_from_context_cues_and_uri_schemes(table):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "😀 SSN 123-45-6789": [("ssn", "123-45-6789")],
        "ssn 666-45-6789": [],
        "Account no. 0012 3456": [("account", "0012 3456")],
        "discount account of 2024": [],
        "ftp://ann:pw@host/x": [("url_account", "ann:pw")],
        "https://host/x": [],
        "tel:030-123456": [("local_phone", "030-123456")],
        "hotel: 030-123456": [],
        "write ann [at] mail [dot] test now": [
            ("spelled_email", "ann [at] mail [dot] test")
        ],
    }
    for (text, expected), spans in zip(cases.items(), detect_spans(table, cases)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_null_empty_and_very_long_texts(table):
    near_misses = "a" * 300_000 + " " + "@" * 100_000 + "9" * 100_000 + ".1.1.1 é "
    spans = detect_spans(table, [None, "", near_misses + "x@y.z"])
    assert spans == [[], [], [("email", len(near_misses), len(near_misses) + 5)]]


def test_masking_covers_overlapping_spans(table):
    docs = table([(1, "é 1.2.3.4@a.b or +1 (555) 010-0000."), (2, None), (3, "clean")])
    assert_same_rows(
        mask_personal_data(docs),
        [(1, "é <email> or <phone>."), (2, None), (3, "clean")],
    )


def test_report_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = by_patterns(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(personal_data_report(spark, sample_dir).drop("spans"), expected)
