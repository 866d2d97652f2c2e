"""Approximate catalogue statistics from sketches: fixed-size summaries shuffled instead of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.dates import year_of
from shelfspark.operators.joins import union_all

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Frequency sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 64


def works_per_year(editions: DataFrame) -> DataFrame:
    """Return the exact ISBN count and approximate distinct work count for each year."""
    # Hash the wid first, because the sketch skips empty strings.
    approx_work_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("wid"), _DISTINCT_SKETCH_BITS)
    )
    return (
        editions.withColumn("year", year_of(F.col("publish_date")))
        .groupBy("year")
        .agg(
            F.count("year").alias("isbn_count"),
            approx_work_count.alias("work_estimate"),
        )
        .filter(F.col("isbn_count") > 0)
    )


def catalog_quantiles(catalog: Catalog, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of average ratings, vote counts and ISBNs per work."""
    measures = {
        "avg_rating": catalog.ratings.select("avg_rating"),
        "cnt": catalog.ratings.select("cnt"),
        "isbns_per_work": catalog.editions.groupBy("wid").count().select("count"),
    }
    values = union_all(
        df.dropna().select(
            F.lit(name).alias("measure"), df[0].cast("double").alias("value")
        )
        for name, df in measures.items()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY)
    estimates_by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return (
        values.groupBy("measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "measure",
            "value_count",
            estimates_by_percentile.alias("percent", "estimate"),
        )
        .select("measure", "percent", "value_count", "estimate")
    )


def find_heavy_hitters(
    columns: Mapping[str, DataFrame], min_fraction: float
) -> DataFrame:
    """Find the values in at least ``min_fraction`` of the rows of each named one-column DataFrame.

    There are no false negatives, and no value below half that fraction is reported.
    """
    # The count error is at most 3.5 / max_items_tracked of all rows, or a tenth of min_fraction.
    max_items_tracked = ceil(35 / min_fraction)
    cutoff = 0.75 * min_fraction
    values = union_all(
        df.toDF("value").withColumn("source_column", F.lit(name))
        for name, df in columns.items()
    )
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {ceil(2 / cutoff)})")
    return (
        values.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("source_column", "group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("source_column")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "source_column",
            "rows",
            F.inline(frequent_items).alias("key_value", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= cutoff * F.col("rows"))
        .drop("rows")
    )
