"""Helpers for loading embeddings and computing cosine similarity in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) rows with an id and a finite, non-zero vector without nulls."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_valid)


def max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(column)).as_py() or 1 for column in columns)


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert valid embeddings to a float64 matrix, zero-padding each row to ``dimension``.

    Each row is scaled by a power of two, which preserves cosines and avoids overflow when squaring.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return row-wise cosine similarities. A pair's result does not depend on its position."""
    return (a * b).sum(axis=-1) / (
        np.sqrt((a * a).sum(axis=-1)) * np.sqrt((b * b).sum(axis=-1))
    )


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
