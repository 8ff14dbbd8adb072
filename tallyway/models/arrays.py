"""Helpers for fixed-length vector columns in Spark, Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_vector(n_dims: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the `vector` column."""
    return F.array(*(F.expr(f"avg(vector[{dim}])") for dim in range(n_dims)))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def uniform_draws(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of `count` uniform values in (0, 1) for each 64-bit seed, using the SplitMix64 constants."""
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state >> 12) + 0.5) / 2**52
