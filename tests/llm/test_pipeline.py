"""Test that each pipeline stage processes the previous stage's output."""

import random

import corpus_pipeline
from tests.llm.brute_force import generate_random_words
from tocsin.llm.queries import load_sentencepiece_model
from tocsin.llm.tokenization import decode

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "abide bagged jaded chief edge"


def run_pipeline(table, spark, folder, texts):
    rows = [
        (n, text, "xx", f"s{n % 2}", text and len(text)) for n, text in enumerate(texts)
    ]
    table(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    return corpus_pipeline.run(spark, str(folder), str(folder / "out"))


def test_each_stage_produces_expected_output(table, spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(generate_random_words(rng, 100)) for _ in range(20)]
    texts = [f"{text}\n{FOOTER}" for text in clean_texts] + [
        clean_texts[0] + " ace",
        clean_texts[1],
        "12 34",
        None,
    ]
    result_df = run_pipeline(table, spark, tmp_path, texts)

    def read_stage_output(name):
        df = spark.read.parquet(str(tmp_path / "out" / name))
        assert df.dtypes == table([], SCHEMA).dtypes
        return sorted(df.collect())

    expected = [*clean_texts[:19], texts[19]]
    assert [row.text for row in read_stage_output("language_id")] == texts[:22]
    assert [row.text for row in read_stage_output("line_dedup")] == expected + texts[
        20:22
    ]
    assert all(row.n_chars == len(row.text) for row in read_stage_output("line_dedup"))
    assert [row.text for row in read_stage_output("near_dedup")] == expected
    # The first source is capped at two epochs, leaving budget for one epoch of the second.
    mixed_texts = [text for i, text in enumerate(expected) for _ in range(2 - i % 2)]
    assert [row.text for row in read_stage_output("source_mix")] == mixed_texts
    decoded = (
        decode(result_df, load_sentencepiece_model())
        .select("doc_id", "text", "round_trips")
        .collect()
    )
    assert [row[1:] for row in sorted(decoded)] == [
        (text, True) for text in mixed_texts
    ]


def test_empty_input_returns_empty_result(table, spark, tmp_path):
    assert (
        run_pipeline(table, spark, tmp_path, []).select("doc_id", "ids").collect() == []
    )
