"""Small synthetic corpora and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node root group weight tile score lang_pred label ids start length pool blob path "
    "spans gone blocks block origin epoch progress sample_rank shard cell matches count"
).split()


def generate_text(seed, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create (doc_id, text, ...) rows in three partitions, plus columns to catch name clashes."""
    ddl = ", ".join(filter(None, ["doc_id bigint, text string", extra_ddl]))
    return with_conflicting_columns(make_df(spark, ddl, rows).repartition(3))


def embeddings(
    spark: SparkSession, rows: list[tuple], element_type=pa.float32()
) -> DataFrame:
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = [None if vector is None else list(vector) for _, vector in rows]
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
