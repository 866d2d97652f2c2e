"""Exact near-duplicate detection for embeddings by cosine similarity, using cover trees.

Identical vectors are first deduplicated into a single node. The top level of the tree is
distributed: its centres partition the unit sphere into cells, and large cells are hash-partitioned
into shards. A vector is replicated to another cell only if that cell's covering radius allows a
match there. Each remaining shard pair (a *tile*) is processed by one task with a dual-tree
traversal. Vectors within half the distance threshold of a centre form its *core*. They are all
linked to each other, so large near-duplicate clusters are counted without pairwise comparison.

Pruning is effective on clustered vectors. No exact method prunes uniformly distributed
high-dimensional vectors well; in that case the traversal reduces to matrix products between shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    Batches,
    offsets_from_sizes,
    union_edges,
    to_list_array,
    concat_ranges,
)
from shelfspark.llm.cover_tree import MARGIN, CloseRanges, CoverTree
from shelfspark.llm.sampling import hash_sample
from shelfspark.llm.vectors import (
    as_matrix,
    chord_distance,
    l2_normalize,
    filter_valid_vectors,
    max_dimension,
)
from shelfspark.operators.graph import component_roots
from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.session import get_shuffle_partitions

_SAMPLE_PER_CELL = 8
_MIN_CELL_SIZE = 256
_ROWS_PER_BATCH = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    shard_size: int = 8192,
    max_cells: int = 2048,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every (vec_id, embedding) row.

    Two vectors are linked if their cosine similarity, in double precision, is at least
    ``threshold``. ``n_links`` counts a vector's direct neighbours, ``component_id`` is the minimum
    id in its connected component, and ``kept`` is true for the vector with that id. Dense clusters
    are counted in aggregate and never expanded into pairs. Up to ``max_cells`` cell centres are
    selected from a sample of eight vectors per cell; they affect performance only.

    A row has no links, and is kept, if its id is null or its vector is null, zero, or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count once and get
    identical results. Empty input returns no rows.
    """
    with temporary_tables(vectors.sparkSession) as retain:
        nodes = group_identical_vectors(vectors)
        cells = Cells(nodes, threshold, shard_size, max_cells)
        links = cells.tiles(within_cores=False).applyInArrow(
            lambda tile: _Tile(tile, threshold).links(),
            "node bigint, links bigint, root bigint",
        )
        links = materialize(links.union(cells.core_links()))
        roots = component_roots(
            links.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
        node_stats = node_stats.filter("copies > 1 or links > 0")

        rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
        rows = rows.withColumn(
            "embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        component_id = F.coalesce("root", "node", "vec_id")
        result = skew_join(rows, node_stats, "embedding", "left").select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return retain(materialize(result))


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float = 0.95,
    shard_size: int = 2048,
    max_cells: int = 2048,
) -> DataFrame:
    """Return the linked pairs of distinct vectors as (a, b) with a < b.

    Links are defined as in ``find_embedding_duplicates``. Identical vectors are represented by
    their minimum id. The output grows quadratically with the size of a dense cluster.
    """
    tiles = Cells(
        group_identical_vectors(vectors), threshold, shard_size, max_cells
    ).tiles()
    return tiles.applyInArrow(
        lambda tile: _Tile(tile, threshold).pairs(), "a bigint, b bigint"
    )


def group_identical_vectors(vectors: DataFrame) -> DataFrame:
    """Return each distinct valid vector with its minimum id (``node``) and count (``copies``)."""
    grouped = filter_valid_vectors(vectors).distinct().groupBy("embedding")
    return materialize(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )


class Cells:
    """Nodes partitioned by nearest centre.

    Cell ``2c`` is the core of centre ``c``, and cell ``2c + 1`` holds its remaining nodes.
    """

    def __init__(
        self, nodes: DataFrame, threshold: float, shard_size: int, max_cells: int
    ):
        n_nodes, dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
        self._reach = max_distance = float(chord_distance(threshold))
        # Most cells should fit in one shard, with enough cell pairs to use every shuffle partition.
        min_cells = min(
            isqrt(get_shuffle_partitions(nodes.sparkSession)), n_nodes // _MIN_CELL_SIZE
        )
        max_centres = min(
            max_cells, max(3 * n_nodes // (2 * shard_size), min_cells) + 1
        )
        self._centres = centres = _centres(nodes, max_centres, dim or 1, threshold)

        def assign_cells(batches: Batches) -> Batches:
            for rows, distances in _with_distances(batches, centres):
                distance = distances.min(axis=1)
                cell = 2 * distances.argmin(axis=1) + (
                    distance + MARGIN > max_distance / 2
                )
                rows = rows.append_column("cell", pa.array(cell, pa.int32()))
                yield rows.append_column("distance", pa.array(distance))

        schema = f"{nodes.schema.toDDL()}, cell int, distance double"
        self._placed = materialize(nodes.mapInArrow(assign_cells, schema))
        self._shards = [0] * 2 * len(centres)
        self._radii = np.full(2 * len(centres), -np.inf)
        cell_stats = self._placed.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, n_rows, radius in cell_stats.collect():
            self._shards[cell], self._radii[cell] = -(-n_rows // shard_size), radius

    def tiles(self, within_cores: bool = True) -> GroupedData:
        """Replicate each node to the shard pairs that may contain a match and group by pair."""
        centres = self._centres
        radii = self._radii
        max_distance = self._reach + MARGIN

        def add_candidate_cells(batches: Batches) -> Batches:
            for rows, distances in _with_distances(batches, centres):
                # A neighbour lies within its cell's radius and is at least as close to its own
                # centre as to this node's centre.
                radius_bound = np.minimum(
                    radii, rows["distance"].to_numpy()[:, None] + max_distance
                )
                is_candidate = (
                    np.repeat(distances, 2, axis=1) <= radius_bound + max_distance
                )
                own_cell = rows["cell"].to_numpy()
                is_candidate[np.arange(len(own_cell)), own_cell] = within_cores | (
                    own_cell % 2 == 1
                )
                cells = to_list_array(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    offsets_from_sizes(is_candidate.sum(1)),
                )
                yield rows.append_column("visits", cells)

        shard_counts = F.lit(self._shards)
        shard_id = F.pmod(F.xxhash64("node"), shard_counts[F.col("cell")]).cast("int")
        own_shard = F.array("cell", shard_id)
        other_shard = F.array("visit", "part")
        return (
            self._placed.mapInArrow(
                add_candidate_cells, f"{self._placed.schema.toDDL()}, visits array<int>"
            )
            .withColumn("visit", F.explode("visits"))
            .withColumn(
                "part",
                F.explode(F.sequence(F.lit(0), shard_counts[F.col("visit")] - 1)),
            )
            .select(
                F.concat(
                    F.least(own_shard, other_shard), F.greatest(own_shard, other_shard)
                ).alias("tile"),
                (own_shard <= other_shard).alias("left"),
                (own_shard >= other_shard).alias("right"),
                "node",
                "copies",
                "embedding",
            )
            .groupBy("tile")
        )

    def core_links(self) -> DataFrame:
        """Return (node, links, root) for the links within each core."""
        cores = self._placed.filter(F.col("cell") % 2 == 0)
        totals = cores.groupBy("cell").agg(F.sum("copies"), F.min("node"))
        totals = totals.toDF("cell", "all", "root")
        link_count = (F.col("all") - F.col("copies")).alias("links")
        return skew_join(cores, totals, "cell").select("node", link_count, "root")


def _with_distances(
    batches: Batches, centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch[start : start + _ROWS_PER_BATCH]
            yield rows, chord_distance(
                l2_normalize(as_matrix(rows["embedding"], centres.shape[1])) @ centres.T
            )


def _centres(
    nodes: DataFrame, max_centres: int, dim: int, threshold: float
) -> np.ndarray:
    """Select cell centres by greedily covering a sample of the nodes.

    Each centre is the normalised mean of a vector and its uncovered neighbours. Vectors are visited
    in random order, so dense regions get more centres, but a near-duplicate cluster gets only one.
    """
    sample = hash_sample(nodes, "node", max_centres * _SAMPLE_PER_CELL).toArrow()
    uncovered = l2_normalize(as_matrix(sample.sort_by("sample_rank")["embedding"], dim))
    centres = []
    while len(uncovered) and len(centres) < max_centres:
        is_neighbour = uncovered @ uncovered[0] >= max(threshold, 0) - MARGIN
        centres.append(uncovered[is_neighbour].mean(axis=0))
        uncovered = uncovered[~is_neighbour]
    return l2_normalize(np.array(centres or [np.ones(dim)]))


class _Tile:
    """Similarity join of two shards, or self-join of one, with each side in cover tree order."""

    def __init__(self, rows: pa.Table, threshold: float):
        self._alone = pc.all(pc.and_(rows["left"], rows["right"])).as_py()
        sides = (
            [rows]
            if self._alone
            else [rows.filter(rows[side]) for side in ("left", "right")]
        )
        self._close, self._right_from = iter(()), 0
        if all(map(len, sides)):
            dim = max_dimension(rows["embedding"])
            trees = [
                CoverTree(as_matrix(side["embedding"], dim), threshold)
                for side in sides
            ]
            rows = pa.concat_tables(
                side.take(tree.order) for side, tree in zip(sides, trees)
            )
            self._close = trees[0].close_ranges(trees[-1])
            self._right_from = len(rows) - len(sides[-1])
        self._nodes = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()

    def _close_ranges(self) -> Iterator[CloseRanges]:
        for left_start, left_stop, *right in self._close:
            yield CloseRanges(
                left_start, left_stop, *(bound + self._right_from for bound in right)
            )

    def links(self) -> pa.Table:
        """Return the link count and tile-local component root of each node linked in this tile."""
        n_nodes = len(self._nodes)
        prefix_sums = offsets_from_sizes(self._copies)
        # Both are difference arrays, so a range update only touches its two endpoints.
        links, adjacency_diffs = np.zeros((2, n_nodes + 1), np.int64)
        roots = np.arange(n_nodes)
        for ranges in self._close_ranges():
            left, right = ranges[:2], ranges[2:]
            directions = (
                [(left, right)] if self._alone else [(left, right), (right, left)]
            )
            for (start, stop), (other_start, other_stop) in directions:
                np.add.at(
                    links, start, prefix_sums[other_stop] - prefix_sums[other_start]
                )
                np.add.at(
                    links, stop, prefix_sums[other_start] - prefix_sums[other_stop]
                )
                np.add.at(adjacency_diffs, start + 1, 1)
                np.add.at(adjacency_diffs, stop, -1)
            union_edges(roots, ranges.left_start, ranges.right_start)
            # Exclude self-links.
            is_diagonal = ranges.left_start == ranges.right_start
            self_linked = concat_ranges(
                ranges.left_start[is_diagonal], ranges.left_stop[is_diagonal]
            )
            links[self_linked] -= self._copies[self_linked]
            links[self_linked + 1] += self._copies[self_linked]
        connected_to_previous = np.flatnonzero(np.cumsum(adjacency_diffs) > 0)
        union_edges(roots, connected_to_previous, connected_to_previous - 1)
        links = np.cumsum(links)[:-1]
        result = pa.table(
            {"node": self._nodes, "links": links, "root": self._nodes[roots]}
        )
        return result.filter(links > 0)

    def pairs(self) -> pa.Table:
        pair_batches = [np.zeros((2, 0), np.int64)]
        for ranges in self._close_ranges():
            left_sizes = ranges.left_stop - ranges.left_start
            starts = np.repeat(ranges.right_start, left_sizes)
            stops = np.repeat(ranges.right_stop, left_sizes)
            left = np.repeat(
                concat_ranges(ranges.left_start, ranges.left_stop), stops - starts
            )
            edges = np.stack([left, concat_ranges(starts, stops)])
            pair_batches.append(
                np.sort(self._nodes[edges[:, edges[0] < edges[1]]], axis=0)
            )
        a, b = np.concatenate(pair_batches, axis=1)
        return pa.table({"a": a, "b": b})
