"""Arrow and NumPy helpers for processing batches of texts on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd 64-bit multiplier for computing a rolling hash over a sequence of integers.
ROLLING_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_SLICE_BYTES = 512 << 10


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text i are ``distinct[index[bounds[i]:bounds[i+1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry of ``index``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per distinct word, over the words of each text."""
        return np.diff(prefix_sums(word_values[self.index])[self.bounds])


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about 512 KiB to bound memory use. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop].fill_null("")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return apply(text.cast("string"))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.flatten(), "")
    encoded = word_lists.flatten().filter(is_word).dictionary_encode()
    offsets = prefix_sums(is_word.to_numpy(zero_copy_only=False))[
        word_lists.offsets.to_numpy()
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
