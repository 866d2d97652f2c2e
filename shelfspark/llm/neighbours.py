"""Approximate nearest neighbour search by cosine similarity, with one robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so shards are balanced regardless of how the vectors
cluster. The index is a table that can be written once and searched many times. Queries are sent to
every shard in blocks, and the top results from each shard are merged by exact cosine similarity.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    concat_ranges,
    splitmix64,
)
from shelfspark.llm.pruned_graph import SEARCHES_PER_BATCH, beam_search, build_graph
from shelfspark.llm.vectors import (
    as_matrix,
    cosine_similarities,
    l2_normalize,
    filter_valid_vectors,
    max_dimension,
)
from shelfspark.scratch import materialize


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index (vec_id, embedding) rows and return (shard, embedding, vec_ids, node, neighbours).

    Identical vectors in a shard share one node, with their ids in ascending order. A row is skipped
    if its id is null, or its vector is null, zero, or has a null or non-finite component. Duplicate
    rows are indexed once, and shorter vectors are treated as zero-padded.
    """
    valid_vectors = filter_valid_vectors(vectors)
    n_shards = _num_partitions(valid_vectors.count(), shard_size)
    # An explicit partition count stops AQE from coalescing shards, which are small but CPU-heavy.
    sharded_vectors = (
        valid_vectors.withColumn("shard", _hash_partition_id("vec_id", n_shards))
        .repartition(2 * n_shards, "shard")
        .groupBy("shard", "embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    )
    schema = StructType.fromDDL(
        f"{sharded_vectors.schema.toDDL()}, node int, neighbours array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_shard(nodes: pa.Table) -> pa.Table:
        min_ids = pc.list_element(nodes["vec_ids"], 0).to_numpy()
        nodes = nodes.take(np.argsort(splitmix64(min_ids.view(np.uint64))))
        unit_vectors = l2_normalize(
            as_matrix(nodes["embedding"], max_dimension(nodes["embedding"]))
        )
        graph = build_graph(unit_vectors.astype(np.float32), degree, beam_width, alpha)
        edges = to_list_array(graph.ravel(), np.arange(len(graph) + 1) * graph.shape[1])
        nodes = nodes.append_column("node", pa.array(np.arange(len(graph))))
        return nodes.append_column("neighbours", edges).cast(arrow_schema)

    return materialize(
        sharded_vectors.groupBy("shard").applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 160,
    exclude_self: bool = True,
    block_size: int = 16384,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each (vec_id, embedding) query's top ``k`` hits.

    ``score`` is the double-precision cosine similarity of the original vectors. Ranks start at 1,
    and ties are broken by lowest id. With ``exclude_self``, the row with the query's id is excluded.
    Queries are validated like indexed rows. Invalid queries return no rows, as does searching an
    empty index. If an id has several vectors, the nearest is used.
    """
    queries = filter_valid_vectors(queries).toDF("query_id", "query").distinct()
    n_blocks = _num_partitions(queries.count(), block_size)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    search_width = max(beam_width, k + 1)

    def search_block(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
        candidates = _search_shard(
            query_block.sort_by("query_id"), nodes.sort_by("node"), k + 1, search_width
        )
        if exclude_self:
            candidates = candidates[candidates.query_id != candidates.vec_id]
        candidates = candidates.sort_values(
            ["score", "vec_id"], ascending=[False, True]
        )
        candidates = (
            candidates.drop_duplicates(["query_id", "vec_id"])
            .groupby("query_id")
            .head(k)
        )
        return pa.Table.from_pandas(candidates, preserve_index=False)

    query_groups = queries.withColumn("block", _hash_partition_id("query_id", n_blocks))
    query_groups = query_groups.withColumn(
        "shard", _explode_partition_ids(n_shards)
    ).groupBy("shard", "block")
    index_groups = index.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
        "shard", "block"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_groups.cogroup(index_groups)
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _num_partitions(n_rows: int, partition_size: int) -> int:
    return max(1, -(-n_rows // partition_size))


def _hash_partition_id(key_col: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_shard(
    query_block: pa.Table, nodes: pa.Table, k: int, beam_width: int
) -> pd.DataFrame:
    """Return candidates with exact scores, including the top ``k`` ids in each query's beam."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    dim = max_dimension(query_block["query"], nodes["embedding"])
    queries = as_matrix(query_block["query"], dim)
    vectors = as_matrix(nodes["embedding"], dim)
    unit_vectors = l2_normalize(vectors).astype(np.float32)
    query_ids = query_block["query_id"].to_numpy()
    graph = pc.list_flatten(nodes["neighbours"]).to_numpy()
    graph = graph.reshape(len(nodes), max_dimension(nodes["neighbours"]))
    vec_ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_offsets = offsets_from_sizes(pc.list_value_length(nodes["vec_ids"]).to_numpy())

    for batch_indices in map(
        np.array,
        batched(range(len(query_block) if len(nodes) else 0), SEARCHES_PER_BATCH),
    ):
        beam, _ = beam_search(
            unit_vectors,
            graph,
            l2_normalize(queries[batch_indices]).astype(np.float32),
            beam_width,
        )
        beam = np.sort(beam, axis=1)
        scores = np.stack(
            [
                cosine_similarities(queries[i], vectors[node_ids])
                for i, node_ids in zip(batch_indices, beam)
            ]
        )
        scores[:, 1:][beam[:, 1:] == beam[:, :-1]] = -np.inf
        kth_best = np.maximum(np.sort(scores, axis=1)[:, [-k]], -2)
        rows, cols = np.nonzero(scores >= kth_best)
        id_starts = id_offsets[beam[rows, cols]]
        id_counts = np.minimum(id_offsets[beam[rows, cols] + 1] - id_starts, k)
        results.append(
            (
                np.repeat(query_ids[batch_indices[rows]], id_counts),
                vec_ids[concat_ranges(id_starts, id_starts + id_counts)],
                np.repeat(scores[rows, cols], id_counts),
            )
        )
    result_columns = map(np.concatenate, zip(*results))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), result_columns)))
