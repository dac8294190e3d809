"""Test that cached secret scanning scans each blob once per rule and matches a regex search.

All credentials are synthetic.
"""

import hashlib
import random
import re

from tests.comparison import assert_same_rows
from tests.llm.brute_force import read_sample_rows
from tocsin.llm.queries import secret_report
from tocsin.llm.secret_scans import (
    GENERIC_RULES,
    SecretRule,
    read_scan_cache,
    scan_secrets,
)

HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_spans_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_regex_on_random_and_edge_case_texts(table, tmp_path):
    rng = random.Random(1)
    parts = "token= TOKEN toKen secret Api_Key : = ' \" AKIA ABCD1234 0a1b2c3d x é 😀".split()
    texts = [
        "".join(rng.choices([*parts, " "], k=rng.randint(1, 30))) for _ in range(3000)
    ]
    texts += [
        None,
        "",
        HEX,
        "token=secret = 'abcdefghijklmnop'",
        f"😀 {HEX}\n" * 30_000,
    ]
    expected = [
        (doc_id, find_spans_with_regex(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        scan_secrets(table(enumerate(texts)), str(tmp_path / "ledger")), expected
    )
    assert {span[0] for _, spans in expected for span in spans} == PATTERNS.keys()


def test_detects_known_credential_formats(table, tmp_path):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Zz" * 18,
        "slack_token": "xoxb-" + "Zz" * 12,
        "jwt": ".".join(["eyJ" + "Z" * 14] * 3),
    }
    findings_df = scan_secrets(
        table(texts.items(), "path string, text string"), str(tmp_path / "ledger")
    )
    assert_same_rows(
        findings_df, [(kind, [(kind, 0, len(text))]) for kind, text in texts.items()]
    )


def test_scans_only_uncached_blobs_and_rule_versions(table, spark, tmp_path):
    cache_dir = str(tmp_path / "ledger")
    schema = "path string, commit int, text string"

    def scan(rows, rules=GENERIC_RULES):
        return scan_secrets(table(rows, schema), cache_dir, rules)

    def count_rules_per_scan():
        return sorted(
            len(row.rule_versions)
            for row in read_scan_cache(spark, cache_dir).collect()
        )

    history = [("a", 1, HEX), ("b", 1, HEX), ("a", 2, "clean")]
    scan(history)
    assert count_rules_per_scan() == [3, 3]
    findings_df = scan([("moved", 3, HEX), ("a", 3, "new")])
    assert_same_rows(findings_df, [("moved", 3, [("hex", 0, 16)]), ("a", 3, [])])
    assert count_rules_per_scan() == [3, 3, 3]

    findings_df = scan(history, [*GENERIC_RULES[:2], SecretRule("hex", "[a-f]{6,}")])
    spans = [("hex", 10, 16)]
    assert_same_rows(findings_df, [("a", 1, spans), ("b", 1, spans), ("a", 2, [])])
    assert count_rules_per_scan() == [1, 1, 3, 3, 3]

    read_scan_cache(spark, cache_dir).write.mode("append").parquet(cache_dir)
    assert_same_rows(scan(history[:1]), [("a", 1, [("hex", 0, 16)])])


def test_report_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_spans_with_regex(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(secret_report(spark, sample_dir).drop("spans"), expected)
