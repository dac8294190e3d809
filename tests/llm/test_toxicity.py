"""Tests that the classifier detects insults and the fairness penalty reduces identity-term bias.

All sentences are synthetic.
"""

import random
from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import generate_random_words, read_sample_rows
from tocsin.llm.queries import toxicity_scores
from tocsin.llm.toxicity import train_toxicity_model, score_toxicity

FILLER_WORDS = generate_random_words(random.Random(0), 200)
INSULTS = ("moron", "idiot", "scum")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_sentence(rng, *words):
    return (
        " ".join([*rng.sample(FILLER_WORDS, 6), *words, *rng.sample(FILLER_WORDS, 6)])
        + "."
    )


@pytest.fixture(scope="module")
def biased(table):
    """Return documents and labels in which two identity terms appear only in toxic texts."""
    rng = random.Random(1)
    rows = [(generate_sentence(rng), 0) for _ in range(400)] + [(None, 0), ("", 0)]
    rows += [(generate_sentence(rng, rng.choice(INSULTS)), 1) for _ in range(30)]
    rows += [
        (generate_sentence(rng, group, rng.choice(INSULTS)), 1)
        for group in ["gay", "Muslim"] * 40
    ]
    rows += [(generate_sentence(rng, group), 1) for group in ["gay", "Muslim"] * 8]
    labels = [*enumerate(label for _, label in rows), (None, 1), (0, None), (1, 0)]
    return table(enumerate(text for text, _ in rows)), table(labels, LABEL_SCHEMA)


def scores(table, model, texts):
    return [
        row.score
        for row in sorted(score_toxicity(table(enumerate(texts)), model).collect())
    ]


def test_fairness_penalty_removes_false_positives_and_still_flags_insults(
    table, biased
):
    rng = random.Random(2)
    neutral_mentions = [
        generate_sentence(rng, group) for group in ["gay", "MUSLIM"] * 10
    ]
    insults = [
        generate_sentence(rng, "hindu", f"{insult.upper()}!!") for insult in INSULTS
    ]
    insults.append(generate_sentence(rng) * 20_000 + " you,idiot")
    baseline_model = train_toxicity_model(*biased, fairness=0)
    fair_model = train_toxicity_model(*biased)
    assert min(scores(table, baseline_model, neutral_mentions)) > 0.5
    assert max(scores(table, fair_model, [*neutral_mentions, None, "", "123"])) < 0.5
    assert min(scores(table, fair_model, insults)) > 0.5
    assert (
        np.ptp(scores(table, fair_model, ["a gay man", "a straight man", "a tall man"]))
        < 0.01
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_score_is_constant_when_a_class_is_missing(table, labels, score):
    docs_df = table([(1, "some text"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, table(labels, LABEL_SCHEMA))
    )
    assert_same_rows(scored_df.select("score"), [(score,), (score,)])


def test_held_out_accuracy_on_the_larger_sample(spark, sample_dir):
    # The default sample has only six held-out toxic texts and few training insults in most languages.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    test_rows = toxicity_scores(spark, data_dir).where("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in test_rows
        if row.doc_id in true_labels
    ]
    assert np.mean([label == predicted for label, predicted in outcomes]) > 0.95
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.8
