"""Helpers for tables of ``vec_id`` and ``embedding``, and for working with their vectors as matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS_PER_BATCH = 1 << 20


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id`` with its maximum valid ``embedding``, or null if it has none.

    A vector is invalid if it is null or has a null, infinite or NaN component.
    """
    is_valid = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    cleaned = embeddings.filter("vec_id IS NOT NULL").select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    return cleaned.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def as_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Stack vectors as rows, padding short ones with zeros."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices that split a large pairwise comparison into batches with a bounded number of cells."""
    batch_size = max(_CELLS_PER_BATCH // max(num_columns, 1), 1)
    return (
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    )
