"""Skew-tolerant joins that let Spark split a hot key across tasks.

No broadcast hints are used. Spark broadcasts a side only if its estimated or measured size is
below the broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]

_NO_LIMIT = 2**31 - 1


def as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions of ``left``.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That rules out the common cases of
    joining to an aggregate and chaining joins on one key. An unbounded ``coalesce`` moves no data
    and allows filter pushdown, but guarantees no partitioning, so this join gets its own shuffles.

    An inner join can split both sides. For other join types, ``right`` must have few rows per key.
    """
    joined = left.coalesce(_NO_LIMIT).join(right.coalesce(_NO_LIMIT), as_list(on), how)
    return joined.coalesce(_NO_LIMIT)


def semi_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return rows of ``left`` whose key is in ``right``. Either side may have duplicate keys."""
    return skew_join(left, right.select(as_list(on)).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return rows of ``left`` whose key is not in ``right``. Null keys never match."""
    return skew_join(left, right.select(as_list(on)).distinct(), on, "left_anti")


def with_match_flag(
    left: DataFrame, right: DataFrame, on: Keys, flag: str
) -> DataFrame:
    """Add a boolean column marking rows with a match in ``right``, whose keys must be unique."""
    flagged_keys = right.select(*as_list(on), F.lit(True).alias(flag))
    return skew_join(left, flagged_keys, on, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def not_in(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Apply SQL ``NOT IN``: a null in ``right`` drops all rows, and an empty ``right`` keeps all.

    Spark's built-in ``NOT IN`` broadcasts the subquery regardless of size, so the null semantics
    are implemented here on top of a regular anti join.
    """
    value = F.col(column)
    values = right.select(column)
    null_guard = ~values.filter(value.isNull()).exists() & (
        value.isNotNull() | ~values.exists()
    )
    return anti_join(left.filter(null_guard), values, column)
