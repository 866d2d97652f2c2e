"""Connected components within groups, tolerating skew where one group holds most of the rows.

Candidate pairs are never materialized. Each task compares the members of a bounded-size tile and
emits only a spanning forest of the edges it finds.

A group that fits in one block is a single tile. A larger group is hash-partitioned into blocks
twice with independent seeds, which is enough to connect mutual near-duplicates at linear cost. Rows
still outside the group's largest component by weight are then compared with the whole group, one
pair of blocks at a time, so no edge is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    Batches,
    first_occurrence_indices,
    run_offsets,
    sorted_distinct,
    rebatch_by_key,
)
from shelfspark.operators.graph import component_roots
from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.session import get_shuffle_partitions

# Takes the rows of complete tiles, the tile offsets and the rows' union-find roots, and merges the
# roots of linked rows in place. It may skip pairs that are already connected.
Linker = Callable[[pa.Table, np.ndarray, np.ndarray], None]


@dataclass(frozen=True)
class BlockSize:
    """Limits a block's total weight to roughly ``max_weight``, which bounds memory per task.

    If that gives a group fewer tiles than there are partitions, its blocks shrink towards
    ``min_members`` rows to increase parallelism.
    """

    max_weight: int
    min_members: int

    def blocks(
        self, total_weight: Column, n_members: Column, target_blocks: int
    ) -> Column:
        parallel_blocks = F.least(
            F.ceil(n_members / self.min_members), F.lit(target_blocks)
        )
        return F.greatest(F.ceil(total_weight / self.max_weight), parallel_blocks)


def connect_within_groups(
    members: DataFrame, linker: Linker, block_size: BlockSize
) -> DataFrame:
    """Return (node, root) for each linked node, where ``root`` is its component's lowest node.

    ``members`` must have the integer columns ``group``, ``node`` and ``weight``, plus any columns
    that ``linker`` reads.
    """
    with temporary_tables(members.sparkSession) as keep:
        n_blocks = block_size.blocks(
            F.sum("weight"), F.count("*"), get_shuffle_partitions(members.sparkSession)
        )
        block_counts = members.groupBy("group").agg(n_blocks.alias("blocks"))
        large_groups = materialize(block_counts.filter("blocks > 1"))
        block_ids = F.array(
            _assign_block(0, "blocks"), F.col("blocks") + _assign_block(1, "blocks")
        )
        tile_ids = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
            block_ids
        )
        tiles = skew_join(members, large_groups, "group", "left").withColumn(
            "tile", F.explode(tile_ids)
        )
        roots = component_roots(
            _spanning_forests(tiles.withColumn("root", F.col("node")), linker)
        )
        if large_groups.isEmpty():
            return keep(roots)

        labelled_members = skew_join(
            skew_join(members, large_groups, "group", "left_semi"),
            roots,
            "node",
            "left",
        )
        labelled_members = materialize(
            labelled_members.withColumn("root", F.coalesce("root", "node"))
        )
        new_edges = _spanning_forests(
            _remaining_tiles(labelled_members, block_size), linker
        )
        return keep(component_roots(new_edges.union(roots)))


def _assign_block(seed: int, n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group", "node"), n_blocks_col)


def _remaining_tiles(labelled_members: DataFrame, block_size: BlockSize) -> DataFrame:
    """Build tiles covering all pairs except those within a group's largest component by weight."""
    target_blocks = isqrt(2 * get_shuffle_partitions(labelled_members.sparkSession))
    main_component = F.max(F.struct("weight", "members", "root"))
    remaining_totals = [
        F.sum(name) - main_component[name] for name in ("weight", "members")
    ]
    multi_component_groups = (
        labelled_members.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("members"))
        .groupBy("group")
        .agg(
            main_component["root"].alias("main"),
            block_size.blocks(
                main_component["weight"], main_component["members"], target_blocks
            ).alias("main_blocks"),
            block_size.blocks(*remaining_totals, target_blocks).alias("open_blocks"),
        )
        .filter("open_blocks > 0")
    )
    # Open blocks (outside the main component) are numbered first and paired with every block.
    # Main-component blocks are paired only with open blocks.
    in_main = F.col("root") == F.col("main")
    n_open_blocks = F.col("open_blocks")
    block_id = F.when(in_main, n_open_blocks + _assign_block(2, "main_blocks"))
    block_id = block_id.otherwise(_assign_block(2, "open_blocks"))
    n_paired_blocks = F.when(in_main, n_open_blocks).otherwise(
        n_open_blocks + F.col("main_blocks")
    )
    return (
        skew_join(labelled_members, multi_component_groups, "group")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile", F.array(F.least(block_id, "other"), F.greatest(block_id, "other"))
        )
        .select(*labelled_members.columns, "tile")
    )


def _spanning_forests(tiles: DataFrame, linker: Linker) -> DataFrame:
    """Return each tile's spanning forest as edges (a, b). Rows sharing a ``root`` start connected."""

    def compute_forest_edges(batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "tile"):
            component_ids = rows["root"].to_numpy()
            roots = first_occurrence_indices(component_ids)
            initial_roots = sorted_distinct(roots)
            linker(rows, run_offsets(rows["tile"].to_numpy()), roots)
            merged_roots = initial_roots[roots[initial_roots] != initial_roots]
            yield pa.record_batch(
                {
                    "a": component_ids[merged_roots],
                    "b": component_ids[roots[merged_roots]],
                }
            )

    return (
        tiles.withColumn("tile", F.xxhash64("group", "tile"))
        .drop("group", "weight", "blocks", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compute_forest_edges, "a bigint, b bigint")
    )
