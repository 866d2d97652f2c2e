"""Pair generation and row replication, for reports that must output every pair or copy.

The output size cannot be reduced, but the work can be distributed: the pairs are split into tiles,
and each tile has its own join key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join, union_all
from shelfspark.session import get_shuffle_partitions

TILE_SIZE = 1024


def _num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count, so Spark does not coalesce partitions before they grow."""
    return get_shuffle_partitions(df.sparkSession)


def _hash_bucket(columns: list[str], num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))


def pairs_within(
    members: DataFrame, group_col: str, member_col: str, side: int = TILE_SIZE
) -> DataFrame:
    """Return (group, first, second) for each pair of members in a group, with ``first < second``."""
    group_sizes = members.groupBy(group_col).count().filter(F.col("count") > 1)
    members_with_size = skew_join(members, group_sizes, group_col)
    num_buckets = F.ceil(F.col("count") / side)

    def replicate_to_tiles(
        member_alias: str, hash_bucket_col: str, exploded_bucket_col: str
    ) -> DataFrame:
        return members_with_size.select(
            group_col,
            F.col(member_col).alias(member_alias),
            _hash_bucket([member_col], num_buckets).alias(hash_bucket_col),
            _explode_buckets(num_buckets).alias(exploded_bucket_col),
        )

    tile_key = [group_col, "_row", "_column"]
    left = replicate_to_tiles("first", "_row", "_column").repartition(
        _num_partitions(members), *tile_key
    )
    pairs = left.join(replicate_to_tiles("second", "_column", "_row"), tile_key)
    return pairs.filter(F.col("first") < F.col("second")).select(
        group_col, "first", "second"
    )


def tile_by_key(
    key: str,
    few: DataFrame,
    many: DataFrame,
    parent: DataFrame | None = None,
    tile_shape: tuple[int, int] = (16, TILE_SIZE),
) -> DataFrame:
    """Split each key's cross product of ``few`` and ``many`` into tiles of about ``tile_shape`` rows.

    A join would assign a key's whole product to one task, since Spark splits by input size. Here
    each tile is one row containing the key; the arrays ``few``, ``many`` and ``parent``, which hold
    the non-key columns; and ``few_strip``, the zero-based bucket of ``few`` within the key. Each
    pair of rows is in exactly one tile, and the ``parent`` rows are replicated to all of the key's
    tiles. An array is empty only if that input has no rows for the key. A filter on the key is
    pushed down to all inputs.
    """
    inputs = {"few": few, "many": many} | ({} if parent is None else {"parent": parent})
    tagged_dfs = [
        df.select(key, F.struct(df.drop(key).columns).alias(name))
        for name, df in inputs.items()
    ]
    bucket_sizes = dict(zip(("few", "many"), tile_shape, strict=True))
    bucket_counts = [
        F.ceil(F.count(name) / bucket_sizes[name]).alias(f"{name}_strips")
        for name in bucket_sizes
    ]
    skewed_keys = union_all(tagged_dfs[:2]).groupBy(key).agg(*bucket_counts)
    skewed_keys = skewed_keys.filter("few_strips > 1 or many_strips > 1")
    df = skew_join(union_all(tagged_dfs), skewed_keys, key, "left")

    is_valid_tile = F.lit(True)
    for name in bucket_sizes:
        num_buckets = F.greatest(f"{name}_strips", F.lit(1))
        hash_bucket = F.array(_hash_bucket([name], num_buckets))
        all_buckets = F.sequence(F.lit(0), num_buckets - 1)
        bucket = F.explode(
            F.when(F.col(name).isNull(), all_buckets).otherwise(hash_bucket)
        )
        df = df.withColumn(f"{name}_strip", bucket)
        is_valid_tile &= (F.size(name) > 0) | (num_buckets == 1)
    tile_key = [key, "few_strip", "many_strip"]
    return (
        df.repartition(_num_partitions(few), *tile_key)
        .groupBy(*tile_key, "few_strips", "many_strips")
        .agg(*[F.collect_list(name).alias(name) for name in inputs])
        .filter(is_valid_tile)
        .select(key, *inputs, "few_strip")
    )


def repeat_rows(df: DataFrame, count_col: str, side: int = TILE_SIZE) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, which must be at least 1.

    Each row is shuffled as one chunk per ``side`` copies, and fully exploded only after the shuffle.
    """
    chunks = df
    # Split in two stages to keep the intermediate arrays small.
    for chunk_size in (side * side, side):
        remaining = F.explode(F.sequence(count_col, F.lit(1), F.lit(-chunk_size)))
        chunks = chunks.withColumn(count_col, remaining).withColumn(
            count_col, F.least(count_col, F.lit(chunk_size))
        )
    copies = F.explode(F.sequence(F.lit(1), count_col))
    return (
        chunks.repartition(_num_partitions(df))
        .withColumn(count_col, copies)
        .drop(count_col)
    )


def tiled_cross_join(
    left_df: DataFrame, right_df: DataFrame, side: int = TILE_SIZE
) -> DataFrame:
    """Cross join two DataFrames, which must have no column names in common.

    ``right_df`` is broadcast if it has at most ``side`` rows, and joined tile by tile otherwise.
    """
    num_tile_columns = ceil(right_df.count() / side)
    should_broadcast = num_tile_columns <= 1
    num_column_buckets = F.lit(max(num_tile_columns, 1))
    num_row_buckets = F.lit(1 if should_broadcast else _num_partitions(left_df))
    left = left_df.withColumn("_row", _hash_bucket(left_df.columns, num_row_buckets))
    left = left.withColumn("_column", _explode_buckets(num_column_buckets))
    right = right_df.withColumn(
        "_column", _hash_bucket(right_df.columns, num_column_buckets)
    )
    right = right.withColumn("_row", _explode_buckets(num_row_buckets))
    joined = left.join(
        F.broadcast(right) if should_broadcast else right, ["_row", "_column"]
    )
    return joined.drop("_row", "_column")
