"""Quantise embeddings to integers, so that distances and scores are exact regardless of partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.batches import unpack_list_array

SCALE = 1024
# For vectors up to this L2 norm, squared distances and inner products fit in a 64-bit integer.
MAX_LENGTH = 1.5e9


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null and all its components are finite numbers. Never returns null."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    ).eqNullSafe(True)


def quantise(vector: Column, scale: int = SCALE) -> Column:
    """Cast each component of a valid vector to double, multiply it by ``scale`` and round down."""
    return F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale)
    )


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack quantised vectors as the rows of a matrix, zero-padded to ``dim`` columns."""
    values, bounds = unpack_list_array(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(bounds)[:, None]] = values
    if np.linalg.norm(matrix, axis=1).max(initial=0) > MAX_LENGTH:
        raise OverflowError(
            f"a scaled vector is longer than {MAX_LENGTH:,.0f}; choose a smaller scale"
        )
    return matrix
