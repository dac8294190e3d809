"""Unit tests for column expressions. The malformed values are synthetic."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tocsin.functions import cells, dates, text
from tocsin.functions.literals import matching_ids, create_local_df


def evaluate_column(spark, column, values, data_type="string"):
    df = create_local_df(
        spark, [{"cell": value} for value in values], f"cell {data_type}"
    )
    return [row[0] for row in df.select(column).collect()]


def assert_column_results(spark, column, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate_column(spark, column, expected, data_type)))
        == expected
    )


def test_fill_missing_matches_only_exact_null_markers(spark):
    expected = {
        None: "?",
        "": "?",
        "NA": "?",
        "#N/A N/A": "?",
        " NA": " NA",
        "na": "na",
        " ": " ",
    }
    assert_column_results(spark, cells.fill_missing("cell", "?"), expected)


def test_default_is_applied_before_stripping(spark):
    expected = {
        "NA": "?",
        " NA ": "NA",
        " \t": "",
        "\xa0a  b\n": "a  b",
        "\x1fa": "\x1fa",
    }
    assert_column_results(spark, cells.strip_or_default("cell", "?"), expected)


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(0x3100)))) - separators
    )


def test_as_int_truncates_decimals_and_returns_null_for_invalid_values(spark):
    valid = {
        "3": 3,
        " +03.9 ": 3,
        "-2.9": -2,
        "1e2": 100,
        ".5": 0,
        "7.": 7,
        "2147483647.5": 2**31 - 1,
    }
    invalid = [
        "1d",
        "2f",
        "inf",
        "nan",
        "1,200",
        "10+",
        "0x1p3",
        "3\n",
        "٣",
        ".",
        "2147483648",
        "1e999",
    ]
    assert_column_results(spark, cells.as_int("cell"), valid | dict.fromkeys(invalid))


def test_parse_id_preserves_precision(spark):
    valid = {
        "9007199254740993": 2**53 + 1,
        " -7 ": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    assert_column_results(
        spark,
        cells.parse_id("cell"),
        valid | dict.fromkeys([str(2**63), "1.0", "1e3", "\t1", ""]),
    )


def test_parses_short_dates(spark):
    date = datetime.date
    valid = {
        "9-Feb-68": date(2068, 2, 9),
        "01-JAN-69": date(1969, 1, 1),
        "29-feb-00": date(2000, 2, 29),
    }
    invalid = [
        "31-Feb-01",
        "0-Jan-01",
        "1-June-01",
        "1-Jan-2001",
        "1-anF-01",
        " 1-Jan-01",
        "1-Jan-01\n",
    ]
    assert_column_results(
        spark, dates.parse_short_date("cell"), valid | dict.fromkeys(invalid)
    )
    assert_column_results(
        spark,
        dates.parse_short_date("cell", 1900),
        {"9-Feb-68": date(1968, 2, 9), "29-Feb-00": None},
    )


def test_parses_iso_dates(spark):
    valid = {"2024-1-5": datetime.date(2024, 1, 5), "0001-01-01": datetime.date.min}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "24-01-05",
        "2024-01",
        "2024-01-05T10:00:00Z",
        "2024-01-05 ",
    ]
    assert_column_results(
        spark, dates.parse_iso_date("cell"), valid | dict.fromkeys(invalid)
    )


def test_parses_date_arguments():
    assert dates.read_date("2020-2-9") == dates.read_date(datetime.date(2020, 2, 9))
    assert dates.read_date("") is None
    for invalid in ("2019-02-30", "never"):
        with pytest.raises(ValueError, match=invalid):
            dates.read_date(invalid)


def test_splits_text_into_alphanumeric_tokens(spark):
    sentence = "CAFÉ-terrace, file_no 58: İzmir 日报"
    expected = ["café", "terrace", "file", "no", "58", "izmir", "日报"]
    assert_column_results(
        spark, text.words("cell"), {sentence: expected, "?!": [], None: None}
    )
    assert text.tokenize_query(sentence) == expected


@pytest.mark.parametrize(
    ("phrase", "match", "other"),
    [
        ("CAFÉ", "un café", "un cafe"),
        ("a%b", "a\n\nb", "ba"),
        ("a_b", "a😀b", "ab"),
        ("a\\b", "A\\B", "ab"),
        ("a\\%b", "a\\xb", "a%b"),
        ("(.*_", "(.*!", "(abc"),
        ("ΟΔΟΣ", "οδοσήμανση", "οδό"),
    ],
)
def test_phrase_matching(spark, phrase, match, other):
    column = text.contains_phrase([text.fold_case("cell")], phrase)
    assert_column_results(spark, column, {match: True, other: False, None: None})


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.text("aB%_.", min_size=1, max_size=5),
    st.lists(st.text("Ab.\n", max_size=8), max_size=20),
)
def test_phrase_matching_agrees_with_backtracking_regex(spark, phrase, texts):
    pattern = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in phrase
    )
    expected = [bool(re.search(pattern, value, re.I | re.S)) for value in texts]
    column = text.contains_phrase([text.fold_case("cell")], phrase)
    assert evaluate_column(spark, column, texts) == expected


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    column = text.contains_phrase([F.col("cell")], "a%" * 12 + "b")
    assert evaluate_column(
        spark, column, ["b" + "a" * 100_000, "a" * 100_000 + "b"]
    ) == [False, True]


def test_format_two_decimals_rounds_half_to_even(spark):
    tie_cases = {
        0.125: "0.12",
        0.375: "0.38",
        107 / 40: "2.68",
        1 / 40: "0.02",
        -2.675: "-2.68",
    }
    other_cases = {12345.678: "12345.68", -0.001: "-0.00", 7.0: "7.00"}
    assert_column_results(
        spark, text.format_two_decimals("cell"), tie_cases | other_cases, "double"
    )


def test_matching_ids_returns_ids_of_true_predicates(spark):
    ids = matching_ids({2**40: F.col("cell") > 1, 7: F.col("cell") > 2})
    assert_column_results(
        spark, ids, {1: [], 2: [2**40], 3: [2**40, 7], None: []}, "int"
    )
