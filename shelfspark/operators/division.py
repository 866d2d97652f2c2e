"""Relational division by counting matches, which is linear in the size of the dividend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join


def divide(dividend: DataFrame, divisor: DataFrame, key: str, item: str) -> DataFrame:
    """Return the keys paired with every item in ``divisor``, or all keys if it is empty.

    ``dividend`` may contain duplicates, but the items in ``divisor`` must be unique.
    """
    divisor_size = divisor.count()
    if divisor_size == 0:
        return dividend.select(key).distinct()
    matches = skew_join(dividend, divisor.select(item), item, "left_semi")
    match_counts = matches.groupBy(key).agg(F.count_distinct(item).alias("count"))
    return match_counts.filter(F.col("count") == divisor_size).select(key)


def divide_each(
    dividend: DataFrame, divisors: DataFrame, key: str, item: str, label: str
) -> DataFrame:
    """Return (label, key, item_count) for each key paired with all items of a labelled divisor."""
    divisor_sizes = divisors.groupBy(label).agg(F.count("*").alias("item_count"))
    match_counts = skew_join(dividend, divisors, item).groupBy(label, key)
    match_counts = match_counts.agg(F.count_distinct(item).alias("item_count"))
    return skew_join(match_counts, divisor_sizes, [label, "item_count"], "left_semi")
