"""Deduplication and top-N per group. Tasks prune rows before the shuffle, which limits skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import Keys, as_list, semi_join, union_all


def first_by(rows: DataFrame, key: Keys, order: Keys) -> DataFrame:
    """Return the first row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, as_list(key), as_list(order), F.min_by)


def last_by(rows: DataFrame, key: Keys, order: Keys) -> DataFrame:
    """Return the last row for each key, ordered by ``order``."""
    return _select_row_per_key(rows, as_list(key), as_list(order), F.max_by)


def _select_row_per_key(
    rows: DataFrame, key: list[str], order: list[str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    if len(order) == 1:
        # Flat columns let Spark use hash instead of sort aggregation when all are fixed-width.
        selected = rows.groupBy(key).agg(
            *[agg_fn(name, *order).alias(name) for name in value_cols]
        )
    else:
        selected_row = agg_fn(F.struct(value_cols), F.struct(order)).alias("_row")
        selected = rows.groupBy(key).agg(selected_row).select(*key, "_row.*")
    return selected.select(rows.columns)


def top_per_group(
    rows: DataFrame, key: Keys, order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank``.

    Spark also applies the rank limit before the shuffle, so a task sends at most ``limit`` rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(as_list(key)).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def deduplicate_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Keys, order: Keys = ()
) -> DataFrame:
    """Return the first incoming row for each new key, as in ``INSERT ... ON CONFLICT DO NOTHING``.

    Omit ``order`` if all incoming rows for a key are identical. Existing keys are first filtered to
    the incoming ones, so a small batch scans a large table without shuffling it.
    """
    existing_keys = semi_join(existing.select(as_list(key)), incoming, key).withColumn(
        "_new", F.lit(False)
    )
    candidates = union_all([incoming.withColumn("_new", F.lit(True)), existing_keys])
    return (
        first_by(candidates, key, ["_new", *as_list(order)]).filter("_new").drop("_new")
    )
