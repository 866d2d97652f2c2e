"""Read input tables by name from a folder, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.catalog import Catalog
from shelfspark.schema import INPUT_SCHEMAS, get_schema
from shelfspark.sources.files import HadoopFileSystem


def _infer_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def read_table(
    spark: SparkSession, name: str, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a catalog or input table from Parquet or JSON Lines.

    The format is inferred from the file extension unless specified. A JSON line that does not
    match the declared schema fails the read instead of becoming a row of nulls.
    """
    reader = spark.read.schema(get_schema(name)).option("mode", "FAILFAST")
    return reader.format(file_format or _infer_format(path)).load(path)


def stream_table(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files at ``path``."""
    reader = spark.readStream.schema(get_schema(name)).option("mode", "FAILFAST")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single file path, but accepts a glob matching a file or folder.
    parent, sep, basename = path.rstrip("/").rpartition("/")
    return reader.format(file_format or _infer_format(path)).load(
        f"{parent}{sep}{{{basename}}}"
    )


class DataFolder(Catalog):
    """Tables stored as ``<path>/<name>.parquet``, each a single file or a folder of files.

    The four input tables may be stored as ``<name>.jsonl`` instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, lambda name: read_table(spark, name, self.path_of(name))
        )
        self.path = path.rstrip("/")

    def path_of(self, name: str) -> str:
        parquet_path = f"{self.path}/{name}.parquet"
        jsonl_path = f"{self.path}/{name}.jsonl"
        if name in INPUT_SCHEMAS and HadoopFileSystem(self.spark, self.path).exists(
            jsonl_path
        ):
            return jsonl_path
        return parquet_path

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_table(
            self.spark, name, self.path_of(name), files_per_batch=files_per_batch
        )
