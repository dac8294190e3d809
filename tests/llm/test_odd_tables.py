"""Test operators and stages with empty input, nulls, duplicates and column name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tocsin.llm.embedding_dedup import group_near_embeddings
from tocsin.llm.language import identify_language, fit_language_filters
from tocsin.llm.line_dedup import LineIndex
from tocsin.llm.mixing import allocate_copies, compute_source_rates
from tocsin.llm.near_dedup import group_near_duplicates
from tocsin.llm.personal_data import find_personal_data
from tocsin.llm.secret_scans import scan_secrets
from tocsin.llm.top_k import quantize, search_top_k
from tocsin.llm.toxicity import train_toxicity_model, score_toxicity
from tocsin.workspace import generate_unique_path

SCHEMA = """doc_id bigint, text string, lang string, source string, n_chars bigint, toxic int,
    vec_id bigint, embedding array<float>"""
DUPLICATE_ROW = (1, "the", "en", "web", 3, 0, 1, [1.0])
ROWS = [DUPLICATE_ROW, DUPLICATE_ROW, (None,) * 8]
# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    """row blob block bucket component content count document dropped group hash keeper
    leader lines lot node place rate sketch vector verdict weight word col pos _salt Label a.b
""".split()
)


def make_scratch_dir(df):
    return generate_unique_path(df.sparkSession, "test")


def get_pipeline_stage(name):
    return lambda df: dict(corpus_pipeline.STAGES)[name](df.sparkSession, df, "unused")


# Each case is (operator, output columns to check, expected values for ROWS).
CASES = {
    "personal_data": (find_personal_data, ["spans"], [([],)] * 3),
    "secrets": (
        lambda df: scan_secrets(df, make_scratch_dir(df)),
        ["spans"],
        [([],)] * 3,
    ),
    "toxicity": (
        lambda df: score_toxicity(df, train_toxicity_model(df, df)),
        ["score"],
        [(1 / 7,)] * 3,
    ),
    "language": (
        lambda df: identify_language(df, fit_language_filters(df)),
        ["lang_pred", "score"],
        [("en", 1), ("en", 1), ("und", 0)],
    ),
    "lines": (
        lambda df: LineIndex(df.sparkSession, make_scratch_dir(df)).deduplicate(df),
        ["n_lines", "n_dropped"],
        [(1, 0)] * 3,
    ),
    "mixing": (
        lambda df: allocate_copies(df, compute_source_rates(df, [1], budget=2)),
        ["size", "source_size", "target", "n_copies"],
        [(1, 2, 4, 2), (1, 2, 4, 2), (0, 0, 0, 0)],
    ),
    "near_duplicates": (
        group_near_duplicates,
        ["n_shingles", "component_id", "kept"],
        [(1, 1, True), (1, 1, True), (0, None, False)],
    ),
    "embeddings": (
        group_near_embeddings,
        ["n_links", "component_id", "kept"],
        [(1, 1, True), (1, 1, True), (0, None, False)],
    ),
    "top_k": (
        lambda df: search_top_k(
            quantize(df.withColumn("vec_id", F.lit(0))), quantize(df)
        ),
        ["query_id", "rank", "score"],
        [(0, 1, 1 << 20), (0, 2, 1 << 20)],
    ),
    "language_stage": (get_pipeline_stage("language_id"), ["doc_id"], [(1,), (1,)]),
    "line_stage": (
        get_pipeline_stage("line_dedup"),
        ["text", "n_chars"],
        [("the", 3)] * 2 + [(None, None)],
    ),
    "near_stage": (get_pipeline_stage("near_dedup"), ["doc_id"], [(1,), (None,)]),
    "piece_stage": (
        get_pipeline_stage("sentencepiece"),
        ["ids", "n_tokens"],
        [([272], 1)] * 2 + [([], 0)],
    ),
}


def add_conflicting_columns(df, names):
    return df.withColumns(
        {name: F.lit("own") for name in names if name not in df.columns}
    )


def assert_conflicting_columns_unchanged(result):
    for name in set(INTERNAL_COLUMN_NAMES) & set(result.column_names):
        assert set(result[name].to_pylist()) == {"own"}


@pytest.mark.parametrize("name", CASES)
def test_handles_nulls_duplicates_and_conflicting_columns(table, name):
    operator, columns, expected = CASES[name]
    df = add_conflicting_columns(table(ROWS, SCHEMA), INTERNAL_COLUMN_NAMES + columns)
    result = operator(df).toArrow()
    assert_same_rows(result.select(columns), expected)
    assert_conflicting_columns_unchanged(result)
    if name not in ("near_duplicates", "top_k"):
        assert set(df.columns) - set(result.column_names) <= {"text"}


def test_mixing_stage_preserves_columns_when_upsampling(table):
    df = add_conflicting_columns(
        table(ROWS, SCHEMA), [*INTERNAL_COLUMN_NAMES, "size", "n_copies"]
    )
    result = get_pipeline_stage("source_mix")(df).toArrow()
    assert result.column_names == df.columns
    assert result["doc_id"].to_pylist() in ([1] * 2, [1] * 4)
    assert_conflicting_columns_unchanged(result)


@pytest.mark.parametrize(
    "name", [name for name in CASES if not name.endswith("_stage")]
)
def test_empty_input_returns_empty_result(table, name):
    operator, columns, _ = CASES[name]
    assert operator(table([], SCHEMA)).select(columns).collect() == []
