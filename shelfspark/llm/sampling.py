"""Deterministic, bounded-size sampling for fitting classifiers and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join

_HASH_RANGE = 1 << 53


def _draw(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_HASH_RANGE)) / _HASH_RANGE


def downsample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key``; larger inputs yield nearly that many.

    Uses only filters and counts, so even a large sample has no single-task bottleneck.
    """
    sample, fraction = df, 1.0
    while (count := sample.count()) > size:
        fraction *= 0.99 * size / count
        sample = df.filter(_draw(key) < fraction)
    return sample


def hash_sample(
    df: DataFrame, key: str, size: int, per: str | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hashes, for each value of ``per`` if given.

    Adds a 1-based ``sample_rank``. Each stratum is pre-filtered to about twice the sample size, so
    no task has to rank an entire stratum.
    """
    stratum = F.xxhash64(per) if per else F.lit(0)
    hashed = df.withColumns({"_stratum": stratum, "_draw": _draw(key)})
    if per:
        stratum_sizes = hashed.groupBy("_stratum").agg(F.count("*").alias("_rows"))
        hashed = skew_join(hashed, stratum_sizes, "_stratum")
    else:
        hashed = hashed.withColumn("_rows", F.lit(df.count()))
    stratum_window = Window.partitionBy("_stratum").orderBy("_draw", key)
    return (
        hashed.filter(F.col("_draw") * F.col("_rows") < 2 * size + 64)
        .withColumn("sample_rank", F.row_number().over(stratum_window))
        .filter(F.col("sample_rank") <= size)
        .drop("_stratum", "_draw", "_rows")
    )
