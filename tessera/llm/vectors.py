"""Vectors of a table as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Components are measured in steps of 1 / SCALE.
SCALE = 256


def complete(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with a vector, all of whose components are finite numbers."""
    return vectors.where(f"size({vector}) > 0 AND forall({vector}, x -> coalesce(abs(x) < double('Infinity'), false))")


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row per vector.

    All vectors must have the same length, and components must be small enough
    for sums of their products to fit 64 bits; anything else is an error.
    """
    lengths = pc.unique(pc.list_value_length(vectors))
    if len(lengths) != 1:
        raise ValueError(f"vectors of different lengths cannot be compared: {sorted(lengths.to_pylist())}")
    width = lengths[0].as_py()
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if 4.0 * width * np.abs(steps).max() ** 2 >= 2.0**63:
        raise ValueError(f"components up to {np.abs(steps).max() / SCALE:g} are too large for exact sums")
    return steps.astype(np.int64).reshape(-1, width)
