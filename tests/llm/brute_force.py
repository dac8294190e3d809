"""Plain Python helpers for computing expected test results."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow.parquet as pq

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lowercase_text(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def tokenize(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def generate_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum non-null ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    non_null_ids = (
        [ids[node] for node in component if ids[node] is not None]
        for component in components
    )
    return list(
        zip(degrees, (min(member_ids, default=None) for member_ids in non_null_ids))
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
