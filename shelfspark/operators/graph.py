"""Graph traversal using iterative joins. Every loop runs to convergence, with no depth limit.

State is checkpointed to shared storage after each iteration, so query plans stay short and a lost
executor costs at most one iteration. Each checkpoint is deleted once the next one is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.scratch import discard, make_unique_path, materialize, temporary_tables


def connected_components(
    members: DataFrame, group: str, member: str, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Return (member, root, size) for each member connected to another through shared groups.

    ``root`` is the lowest member of the component. Each group becomes a star with an edge from
    every member to its lowest one, so the edge count is linear in the group size.
    """
    bounds = members.groupBy(group).agg(
        F.min(member).alias("a"), F.max(member).alias("highest")
    )
    shared_groups = bounds.filter(F.col("a") != F.col("highest"))
    edges = skew_join(members, shared_groups, group).select(
        "a", F.col(member).alias("b")
    )
    roots = component_roots(edges, edges_per_chunk)
    sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
    return skew_join(roots, sizes, "root").select(
        F.col("node").alias(member), "root", "size"
    )


def component_roots(edges: DataFrame, edges_per_chunk: int = 1_000_000) -> DataFrame:
    """Return (node, root), mapping each endpoint of the (a, b) edges to its component's lowest node.

    Uses randomised contraction. Each iteration relabels a node with the lowest-hash node known to
    be connected to it and drops the resulting self-loops. Direct neighbours alone shrink the graph
    by a constant factor in expectation, so even a path needs only a logarithmic number of
    iterations (Bögeholz, Brand and Todor, ICDE 2020). Each task also finds local components within
    chunks of ``edges_per_chunk`` edges. The first iteration always runs over the edges' partitions,
    and a single task finishes the contracted graph once at most that many edges remain.
    Self-loops in the input are ignored.
    """
    schema = "node {0}, label {0}, hash bigint".format(
        edges.schema["a"].dataType.simpleString()
    )
    labeler = _make_component_labeler(edges_per_chunk)
    with temporary_tables(edges.sparkSession) as keep:
        mappings = []
        edges = _normalize_edges(edges)
        while not mappings or edges.count() > edges_per_chunk:
            hashes = {
                f"{end}_hash": F.xxhash64(F.lit(len(mappings)), end) for end in "ab"
            }
            candidates = (
                edges.withColumns(hashes).mapInArrow(labeler, schema).groupBy("node")
            )
            mapping = materialize(
                candidates.agg(F.min_by("label", "hash").alias("label"))
            )
            mappings.append(mapping)
            prev_edges, edges = edges, _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
            discard(prev_edges)

        # With equal hashes, each component is labelled with its lowest node.
        zero_hashes = {f"{end}_hash": F.lit(0).cast("long") for end in "ab"}
        labels = (
            edges.withColumns(zero_hashes)
            .coalesce(1)
            .mapInArrow(labeler, schema)
            .drop("hash")
        )
        for mapping in reversed(mappings):
            labels = materialize(_relabel_nodes(mapping, "label", labels))
        roots = labels.groupBy(F.col("label").alias("node")).agg(
            F.min("node").alias("label")
        )
        labels = _relabel_nodes(labels, "label", roots)
        return keep(materialize(labels.select("node", F.col("label").alias("root"))))


def _make_component_labeler(edges_per_chunk: int) -> Callable:
    """Return a ``mapInArrow`` function that labels components chunk by chunk to bound memory."""

    def label_components(edges: pa.Table) -> pa.Table:
        nodes = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
        nodes = nodes.dictionary_encode()
        endpoints = nodes.indices.to_numpy()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[endpoints] = np.concatenate([edges["a_hash"], edges["b_hash"]])

        # Union-find over hash ranks: link roots to lower ones until no edge connects two roots.
        by_node = pc.sort_indices(nodes.dictionary).to_numpy()
        by_rank = by_node[np.argsort(hashes[by_node], kind="stable")]
        a, b = np.argsort(by_rank)[endpoints].reshape(2, -1)
        parent = np.arange(len(hashes))
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        roots = by_rank[parent]
        columns = [
            nodes.dictionary.take(by_rank),
            nodes.dictionary.take(roots),
            hashes[roots],
        ]
        return pa.table(columns, ["node", "label", "hash"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < edges_per_chunk
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
            yield from label_components(pa.Table.from_batches(chunk)).to_batches(
                len(first_batch)
            )

    return label_partition


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(F.col("node").alias(column), F.col("label").alias("_name"))
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")


def shortest_distances(
    members: DataFrame, group: str, member: str, start: str
) -> DataFrame:
    """Return (member, distance), the shortest distance from ``start`` in shared-group hops.

    The breadth-first search alternates between members and groups, so it never enumerates the
    pairs within a group.
    """
    spark = members.sparkSession
    output_dir = make_unique_path(spark, "distances")
    schema = members.select(member).schema
    next_frontier = members.filter(F.col(member) == start).select(member).distinct()
    shared_groups = members.groupBy(group).count().filter(F.col("count") > 1)
    members = materialize(skew_join(members, shared_groups, group, "left_semi"))

    recent_frontiers = []
    for distance in count():
        next_frontier.write.parquet(f"{output_dir}/distance={distance}")
        frontier = spark.read.schema(schema).parquet(
            f"{output_dir}/distance={distance}"
        )
        if frontier.isEmpty():
            break
        # A neighbour of the frontier is unvisited unless it is in the current or previous level.
        recent_frontiers = [frontier, *recent_frontiers[:1]]
        groups = skew_join(members, frontier, member, "left_semi")
        neighbours = semi_join(members, groups, group).select(member).distinct()
        next_frontier = neighbours.join(
            union_all(recent_frontiers), member, "left_anti"
        )
    discard(members)
    return spark.read.schema(f"{schema.toDDL()}, distance int").parquet(output_dir)


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers to their final target, returning (node, target, hops).

    ``target`` and ``hops`` are null for paths that lead into a cycle. Pointer jumping doubles each
    pointer's span per iteration. Every iteration resolves at least one remaining acyclic path, so
    once an iteration makes no progress, only paths into cycles are left.
    """
    state = materialize(
        pointers.withColumns({"hops": F.lit(1).cast("long"), "open": F.lit(True)})
    )
    prev_unresolved_count = None
    unresolved_count = state.count()
    while unresolved_count not in (0, prev_unresolved_count):
        successors = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "open").alias("next"),
        )
        advanced = skew_join(state.filter("open"), successors, "target", "left").select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.open", F.lit(False)).alias("open"),
        )
        prev_state = state
        state = materialize(state.filter("not open").unionByName(advanced))
        discard(prev_state)
        prev_unresolved_count = unresolved_count
        unresolved_count = state.filter("open").count()
    resolved_cols = [
        F.when(~F.col("open"), F.col(name)).alias(name) for name in ("target", "hops")
    ]
    return state.select("node", *resolved_cols)


def traverse_paths(pointers: DataFrame, start_nodes: DataFrame, key: str) -> DataFrame:
    """Return (key, node) for every node on the path from each key's start node, inclusive.

    ``pointers`` is (key, node, target) and must be acyclic; ``start_nodes`` is (key, node). Each
    iteration doubles both the known path prefix and the span of each pointer.
    """
    # Rows with a null node mark their target as visited; the others are the remaining pointers.
    visited = start_nodes.select(key, F.col("node").alias("target"))
    state = materialize(
        union_all([pointers.filter(F.col("target").isNotNull()), visited])
    )
    while not (jumps := state.filter(F.col("node").isNotNull())).isEmpty():
        successors = jumps.select(
            key, F.col("node").alias("target"), F.col("target").alias("next")
        )
        advanced = skew_join(state, successors, [key, "target"])
        advanced = advanced.select(key, "node", F.col("next").alias("target"))
        prev_state = state
        state = materialize(state.filter("node is null").unionByName(advanced))
        discard(prev_state)
    return state.select(key, F.col("target").alias("node"))
