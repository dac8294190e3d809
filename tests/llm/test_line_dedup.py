"""Test that line deduplication matches a brute-force reference regardless of batching."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tests.llm.brute_force import WHITE_SPACE, ascii_lowercase_text
from tocsin.llm.line_dedup import LineIndex
from tocsin.llm.queries import repeated_line_report
from tocsin.sources import files
from tocsin.sql_definitions import load_sql_definition

FOOTER = "all rights are reserved here"


def brute_force_line_dedup(docs):
    def normalize(line):
        return ascii_lowercase_text(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_brute_force_on_random_and_edge_case_documents(
    table, as_if_large, tmp_path, n_batches
):
    rng = random.Random(1)
    lines = [f"a line that is long enough {i}" for i in range(150)]
    lines += [
        "",
        "short",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        "Éa" * 10,
        "\xa0" + lines[0],
    ]

    def randomize_formatting(line):
        return (
            rng.choice(["", " \t"])
            + rng.choice([line, line.upper()])
            + rng.choice(["", "\r"])
        )

    docs = [
        (
            doc_id,
            "\n".join(
                map(randomize_formatting, rng.choices(lines, k=rng.randint(1, 8)))
            ),
        )
        for doc_id in range(-5, 100)
    ]
    long_text = "\n".join(
        f"one of very many lines, number {n}\n{FOOTER}" for n in range(10_000)
    )
    docs += [
        (200, None),
        (201, ""),
        (None, docs[0][1]),
        docs[1],
        (3, FOOTER),
        (7, long_text),
    ]
    docs += [(300 + i, "\n".join([FOOTER, *lines[-8:], FOOTER])) for i in range(3)]
    index = LineIndex(as_if_large, str(tmp_path), fan_out=2)
    assert_same_rows(
        index.deduplicate(table(docs), n_batches), list(brute_force_line_dedup(docs))
    )
    assert [run.level for run in index.runs()] == {1: [0], 5: [2, 0]}[n_batches]
    assert [run.last for run in index.runs()] == {1: [0], 5: [3, 4]}[n_batches]
    assert len(index.merged_folders()) == {1: 0, 5: 6}[n_batches]
    for path in tmp_path.glob("run-*/*.parquet"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(set(hashes))


def test_deduplicates_across_batches_and_replays_are_idempotent(
    table, as_if_large, tmp_path
):
    def count_dropped_lines(*ids):
        deduped_df = LineIndex(as_if_large, str(tmp_path)).deduplicate(
            table((i, FOOTER) for i in ids)
        )
        return [row.n_dropped for row in sorted(deduped_df.collect())]

    assert count_dropped_lines(8, 9) == count_dropped_lines(8, 9) == [0, 0]
    assert count_dropped_lines(5) == [1]
    assert count_dropped_lines(1, 2) == [1, 1]
    index = LineIndex(as_if_large, str(tmp_path))
    assert [index.read(run).count() for run in index.runs()] == [1, 0]


def test_ignores_uncommitted_run(table, as_if_large, tmp_path, monkeypatch):
    index = LineIndex(as_if_large, str(tmp_path / "it's an index"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        index.deduplicate(table([(8, FOOTER), (9, FOOTER)]))
    assert list(Path(index.folder).glob("run-*"))
    deduped_df = index.deduplicate(table((doc_id, FOOTER) for doc_id in (1, 2, 3)))
    assert_same_rows(deduped_df, [(1, "", 1, 1), (2, "", 1, 1), (3, FOOTER, 1, 0)])


def test_report_on_sample_data(spark, sample_dir):
    expected = run_sql_on_parquet(
        load_sql_definition("repeated_line_report"), sample_dir
    )
    assert_same_rows(repeated_line_report(spark, sample_dir), expected)
