"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfspark.session import is_local

_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)
_paths_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="shelfspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/shelfspark/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back.

    Use this for results that are read several times. Readers benefit from column pruning, and
    Spark selects join strategies based on the table's actual size.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return _track_path(spark.read.schema(rows.schema).parquet(path), path)


def bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize ``rows`` as a table bucketed and sorted by ``key``.

    Tables with the same bucket count join on ``key`` without a shuffle. Each bucket is read by a
    single task, so avoid skewed keys.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, "buckets")
    table_name = f"shelfspark_{uuid4().hex}"
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        return _track_path(spark.table(table_name), path)
    finally:
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _track_path(df: DataFrame, path: str) -> DataFrame:
    if (scope_paths := _temporary_paths.get()) is not None:
        scope_paths.append(path)
    _paths_by_df[df] = path
    return df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _delete_path(df.sparkSession, _paths_by_df.pop(df))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that were materialized within this context.

    Yields a function that retains a table, such as the result, by moving it to the parent scope.
    """
    scope_paths: list[str] = []
    parent_paths = _temporary_paths.get()

    def retain(df: DataFrame) -> DataFrame:
        scope_paths.remove(_paths_by_df[df])
        if parent_paths is not None:
            parent_paths.append(_paths_by_df[df])
        return df

    token = _temporary_paths.set(scope_paths)
    try:
        yield retain
    finally:
        _temporary_paths.reset(token)
        for path in scope_paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
