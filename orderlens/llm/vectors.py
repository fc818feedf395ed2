"""Vectors as rows: which ones can be compared, and their directions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """False for vectors that are null or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def is_comparable(vector: Column) -> Column:
    """False for vectors that are null, zero, or hold null or non-finite components."""
    return is_finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
