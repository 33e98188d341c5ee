"""Tables of embedding vectors: one row per id, and which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` with one row for each id that is not null.

    Rows that repeat an id are one vector: the one with the least label, then
    with the least components.
    """
    least = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("least"))
    return least.select("vec_id", "least.label", "least.embedding")


def comparable() -> Column:
    """Whether a row has a label and a vector of finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of ``width`` components each as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)
