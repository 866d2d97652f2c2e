"""Order-dependent operators that avoid processing a whole table or key in a single task.

Each operator splits the ordered rows into slices, processes the slices in parallel, and then
combines the results using per-slice summaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfspark.operators.joins import Keys, as_list
from shelfspark.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
ORDINAL_SLICE_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def with_sparse_ordinal(df: DataFrame, order_by: Keys) -> DataFrame:
    """Add ``tick``, a unique, non-consecutive ordinal that increases with ``order_by``.

    Ordinals with the same bits above ``ORDINAL_SLICE_BITS`` form a slice, and slices are similar in
    size. The result is materialized so that task retries cannot assign different ordinals.
    """
    order_by = as_list(order_by)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(order_by)
    return materialize(sorted_df.withColumn("tick", F.monotonically_increasing_id()))


def number_rows(
    df: DataFrame, order_by: Keys, output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows consecutively by ``order_by`` from ``after + 1``; also return the last number."""
    with_ordinals = with_sparse_ordinal(df, order_by)
    slice_id = F.shiftright("tick", ORDINAL_SLICE_BITS).cast("int")
    # Collects one count per shuffle partition, regardless of the number of rows.
    sizes = dict(with_ordinals.groupBy(slice_id).count().collect())
    slices = range(max(sizes, default=0) + 1)
    offsets = list(accumulate((sizes.get(index, 0) for index in slices), initial=after))
    local_row_number = F.col("tick") % (1 << ORDINAL_SLICE_BITS) + 1
    numbered = with_ordinals.withColumn(
        output_col, F.lit(offsets)[slice_id] + local_row_number
    )
    return NumberedRows(numbered.drop("tick"), offsets[-1])


def with_nearest_non_null(
    df: DataFrame,
    key: Keys,
    position: str,
    slice_bits: int,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the nearest preceding or following non-null value of each expression within a key.

    ``before`` and ``after`` map output column names to expressions. ``position`` must be an integer
    column that is unique within a key, and keys must be non-null. To bound the sort per task, each
    key is sliced by the bits of ``position`` above ``slice_bits``.
    """
    key = as_list(key)
    before = before or {}
    after = after or {}
    sliced = df.withColumn("_slice", F.shiftright(position, slice_bits))
    slice_window = Window.partitionBy(*key, "_slice")
    key_window = Window.partitionBy(key)

    boundary_aggs, carry_cols, nearest = [], [], {}
    for exprs, sort_order, agg_fn in (
        (before, F.asc, F.max_by),
        (after, F.desc, F.min_by),
    ):
        for name, value in exprs.items():
            carry_name = f"_outer_{name}"
            boundary_aggs.append(
                agg_fn(value, F.when(value.isNotNull(), F.col(position))).alias(name)
            )
            carry_cols.append(
                _previous_non_null(F.col(name), key_window, sort_order("_slice")).alias(
                    carry_name
                )
            )
            nearest[name] = F.coalesce(
                _previous_non_null(value, slice_window, sort_order(position)),
                carry_name,
            )

    carry_values = (
        sliced.groupBy(*key, "_slice")
        .agg(*boundary_aggs)
        .select(*key, "_slice", *carry_cols)
    )
    joined = sliced.join(carry_values, [*key, "_slice"], "left")
    return joined.withColumns(nearest).select(*df.columns, *nearest)


def _previous_non_null(value: Column, window: WindowSpec, order_by: Column) -> Column:
    preceding = window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(preceding)


def collapse_runs(
    df: DataFrame, key: Keys, order_by: Keys, value_cols: Keys
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run.

    Adds ``version``, which numbers a key's runs from 1, and ``valid_from`` and ``valid_to``: the
    first ``order_by`` column at the start of this run and the next. Comparisons are null-safe.
    """
    key = as_list(key)
    order_by = as_list(order_by)
    value_cols = as_list(value_cols)
    slice_keys = [*key, "_slice"]
    slice_window = Window.partitionBy(slice_keys).orderBy("tick")
    local_runs = (
        with_sparse_ordinal(df, [*key, *order_by])
        .select(
            *key,
            "tick",
            F.shiftright("tick", ORDINAL_SLICE_BITS).alias("_slice"),
            F.struct(value_cols).alias("_value"),
            F.col(order_by[0]).alias("valid_from"),
        )
        .withColumn("_previous", F.lag("_value").over(slice_window))
        .filter(~F.col("_value").eqNullSafe(F.col("_previous")))
        .withColumn("_piece", F.row_number().over(slice_window))
        .withColumn("_ends", F.lead("valid_from").over(slice_window))
    )

    # A slice's first run continues the previous slice's last run if their values are equal.
    key_window = Window.partitionBy(key)
    continues_run = F.col("_first").eqNullSafe(
        F.lag("_last").over(key_window.orderBy("_slice"))
    )
    new_run_count = F.col("_pieces") - F.col("_goes_on").cast("long")
    first_new_run_start = F.when(F.col("_goes_on"), F.col("_second_from")).otherwise(
        F.col("_from")
    )
    slice_boundaries = (
        local_runs.groupBy(slice_keys)
        .agg(
            F.min_by("_value", "_piece").alias("_first"),
            F.max_by("_value", "_piece").alias("_last"),
            F.count("*").alias("_pieces"),
            F.min("valid_from").alias("_from"),
            F.min("_ends").alias("_second_from"),
        )
        .withColumn("_goes_on", continues_run)
        .select(
            *slice_keys,
            "_goes_on",
            (
                F.sum(new_run_count).over(key_window.orderBy("_slice"))
                - F.col("_pieces")
            ).alias("_offset"),
            _previous_non_null(first_new_run_start, key_window, F.desc("_slice")).alias(
                "_next_from"
            ),
        )
    )
    return (
        local_runs.join(slice_boundaries, slice_keys)
        .filter((F.col("_piece") > 1) | ~F.col("_goes_on"))
        .select(
            *key,
            (F.col("_offset") + F.col("_piece")).alias("version"),
            "_value.*",
            "valid_from",
            F.coalesce("_ends", "_next_from").alias("valid_to"),
        )
    )
