"""Helpers for columns of embedding vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``n_dims``.

    Each row is scaled by a power of two to avoid overflow and underflow when its values are
    squared. The scaling is exact, so cosine similarities are unchanged.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims))
    values = (
        vectors
        if lengths.max(initial=0) <= n_dims
        else pc.list_slice(vectors, 0, n_dims)
    )
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(values).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
