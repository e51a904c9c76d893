"""Vectors as whole numbers: exact sums and products, alike on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Inner products of a thousand such components still fit into 64 bits.
LARGEST = 1 << 26
EXACT_IN_DOUBLES = 1 << 53


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component ``x`` as ``floor(scale * x)``.

    Null for vectors that are null, empty, hold a null or non-finite component, or
    one that is beyond ``LARGEST`` when scaled.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(scaled, lambda x: x.cast("int")))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of integer vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < EXACT_IN_DOUBLES:  # then doubles are exact, and much faster
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T
