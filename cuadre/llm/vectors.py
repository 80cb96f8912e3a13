"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.llm.arrays import flatten_list_array


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows must be non-zero."""
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
