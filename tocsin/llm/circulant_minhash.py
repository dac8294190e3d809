"""Executor-side shingling, circulant MinHash signatures and exact Jaccard verification.

Circulant MinHash (Li and Li, "C-MinHash", 2022) needs only two permutations for any signature
length. The first permutes the shingles. Coordinate k is the minimum under the second, circularly
shifted by k, so a shingle's values for all coordinates are contiguous in one lookup table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tocsin.llm.texts import (
    ROLLING_HASH_MULTIPLIER,
    hash_strings,
    find_sorted_indices,
    prefix_sums,
    sorted_distinct,
    split_words,
)

_UNIVERSE_BITS = 20
_SHINGLES_PER_STEP = 1024
_MILLION = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and MinHash LSH settings for near-duplicate detection.

    Two texts are similar if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``, which is exact to six decimal places. Text is split on ASCII
    whitespace, with A-Z lowercased. Signatures use enough bands of ``band_rows`` one-byte
    coordinates to keep the false negative rate at most ``miss_rate`` for pairs at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def n_bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate / 2)
        return math.ceil(math.log(self.miss_rate / 2, band_miss_prob))

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """High-probability lower bound on the number of matching coordinates in a similar pair."""
        pmf = reduce(
            np.convolve, [[1 - self.threshold, self.threshold]] * self.n_coordinates
        )
        return int(sum(cdf <= self.miss_rate / 2 for cdf in accumulate(pmf)))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation and, indexed by its values, all circular shifts of the second."""
        rng = np.random.default_rng(self.seed)
        size = 1 << _UNIVERSE_BITS
        first_perm, second_perm = (
            rng.permutation(size).astype(np.int32) for _ in range(2)
        )
        wrapped = np.resize(second_perm, size + self.n_coordinates - 1)
        return first_perm, sliding_window_view(wrapped, self.n_coordinates)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.index]
        sets = []
        for start, stop in pairwise(words.bounds):
            width = max(min(self.shingle_words, stop - start), 1)
            columns = (
                hashes[start + shift : stop - width + shift + 1]
                for shift in range(width)
            )
            sets.append(
                sorted_distinct(
                    reduce(lambda acc, x: acc * ROLLING_HASH_MULTIPLIER + x, columns)
                )
            )
        return sets

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping the lowest byte of each coordinate."""
        first_perm, shifts = self._permutations
        indices = first_perm[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).view(np.int64)
        ]
        minima = np.full(self.n_coordinates, len(first_perm), np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                shifts[indices[start : start + _SHINGLES_PER_STEP]].min(0),
                out=minima,
            )
        return minima.astype(np.uint8).tobytes()

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set digest (``content``), shingle count and signature."""
        sets = self.shingle_sets(texts)
        columns = {
            "content": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "signature": pa.array(map(self.signature, sets), pa.binary()),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` serialized as binary values."""
        return pa.array(
            [shingles.tobytes() for shingles in self.shingle_sets(texts)], pa.binary()
        )

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return intersection * _MILLION >= union * round(self.threshold * _MILLION)

    def confirm(self, query: bytes, candidates: Sequence[bytes]) -> np.ndarray:
        """Return a mask of packed sets whose exact Jaccard with ``query`` meets the threshold."""
        shingles = np.frombuffer(query, np.uint64)
        sizes = (
            np.fromiter(map(len, candidates), np.int64, len(candidates))
            // shingles.itemsize
        )
        is_shared = (
            find_sorted_indices(
                shingles, np.frombuffer(b"".join(candidates), np.uint64)
            )
            >= 0
        )
        intersection = np.diff(prefix_sums(is_shared)[prefix_sums(sizes)])
        return self.reaches(intersection, len(shingles) + sizes - intersection)
