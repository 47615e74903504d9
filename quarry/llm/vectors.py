"""Vector columns: which rows take part, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose array ``column`` is not null, has only finite entries, and has the length that most such rows have."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = df.where(finite & (F.size(column) > 0))
    lengths = whole.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return whole.where(F.size(column) == (most["length"] if most else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(rows).reshape(-1)))
