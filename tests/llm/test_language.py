"""Test language identification on held-out texts and rejection of unknown languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import generate_random_words, read_sample_rows
from tocsin.llm.language import (
    LanguageFilters,
    identify_language,
    keep_known_languages,
    fit_language_filters,
)
from tocsin.llm.queries import language_predictions

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Synthetic languages with heavily overlapping alphabets, too many to fit in a one-byte bitmask.
ALPHABETS = {f"l{n}": LETTERS[2 * n : 2 * n + 7] for n in range(10)} | {
    "han": "山水火木金土"
}


def generate_text(seed, language, n_words=40):
    return " ".join(
        generate_random_words(random.Random(seed), n_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def filters(table):
    rows = [
        (language, generate_text(seed, language))
        for language in ALPHABETS
        for seed in range(30)
    ]
    rows += [
        (None, "ωωω"),
        ("l0", None),
        ("digits", "123"),
        *[("l0", generate_text(0, "l9", 3))] * 500,
    ]
    return fit_language_filters(
        table(rows, "lang string, text string"), texts_per_language=500
    )


def test_identifies_language_of_held_out_texts(table, filters):
    rows = [
        (lang, generate_text(seed, lang).upper())
        for lang in ALPHABETS
        for seed in (100, 101)
    ]
    rows.append(
        ("l5", generate_text(0, "l1", 10_000) + " " + generate_text(0, "l5", 400_000))
    )
    predictions_df = identify_language(table(rows, "lang string, text string"), filters)
    assert sorted(filters.languages) == sorted(ALPHABETS)
    assert predictions_df.where(
        "lang != lang_pred OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(table, filters):
    docs = table(
        enumerate(
            [None, "", " 12 😀 ²!", "ωψχ φυτ σρπ οξν μλκ", generate_text(0, "l3")]
        )
    )
    predictions_df = (
        identify_language(docs, filters)
        .where("doc_id < 3")
        .select("lang_pred", "score")
    )
    assert_same_rows(predictions_df, [("und", 0)] * 3)
    assert_same_rows(keep_known_languages(docs, filters), [(4, generate_text(0, "l3"))])


def test_predictions_are_independent_of_batching(filters):
    texts = ["ab", "c", "", "山", "xyz, a"]
    unbatched_predictions = [filters.verdicts(pa.array([text]))[0] for text in texts]
    assert list(filters.verdicts(pa.array(texts))) == unbatched_predictions


def test_corrects_for_false_positives_and_breaks_ties_by_name():
    noise = np.random.default_rng(1).integers(2, size=(1 << 16, 1), dtype=np.uint8) * 3
    filters = LanguageFilters(["a", "b"], [4], noise, np.array([0.125, 0.125]))
    text = " ".join(generate_random_words(random.Random(1), 5000, LETTERS))
    prediction = filters.verdicts(pa.array([text]))[0].as_py()
    assert prediction == {"lang_pred": "a", "score": pytest.approx(0, abs=0.02)}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = language_predictions(spark, sample_dir).where("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
