"""Tests that the pairs found at edit distance 1 match a brute-force pairwise comparison."""

from itertools import combinations, product

import pytest

from tests.comparison import assert_same_rows
from tocsin.functions.literals import create_local_df
from tocsin.operators import edit_distance


def single_char_deletions(text):
    return {text[:i] + text[i + 1 :] for i in range(len(text))}


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return left in single_char_deletions(right) or right in single_char_deletions(left)


def find_one_edit_pairs(spark, texts):
    records = [{"text_id": text_id, "text": text} for text_id, text in enumerate(texts)]
    return edit_distance.one_edit_apart(
        create_local_df(spark, records, "text_id bigint, text string")
    )


@pytest.mark.parametrize("block", [1, 2, 3, 256])
def test_matches_brute_force_on_all_short_strings(spark, monkeypatch, block):
    monkeypatch.setattr(edit_distance, "BLOCK", block)
    texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé𐐨", repeat=length)
    ]
    expected = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert_same_rows(find_one_edit_pairs(spark, texts), expected)


def test_finds_edits_at_any_position_in_long_string(spark):
    base = "".join(map(str, range(1500)))
    variants = [
        base[:i] + replacement + base[i + 1 :]
        for i in (0, 255, 256, len(base) - 1)
        for replacement in ("", "x")
    ]
    texts = list(dict.fromkeys([base, base + "x", *variants]))
    expected = [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    assert_same_rows(find_one_edit_pairs(spark, texts), expected)
