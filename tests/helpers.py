"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import importlib
import importlib.util
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfspark import Catalog
from shelfspark.schema import INPUT_SCHEMAS, TABLES, get_schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(3,2)": pa.decimal128(3, 2),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named catalogue or input table."""
    return make_df(spark, get_schema(name), rows)


def make_catalog(spark: SparkSession, **tables: Iterable[tuple]) -> Catalog:
    return Catalog.of(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def append_parquet_file(folder: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table in a data folder as a single Parquet file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(get_schema(name), rows),
        table_dir / f"part-{index:03d}.parquet",
    )


def write_data_folder(
    folder: Path, tables: dict[str, list[tuple]], files: int = 1
) -> str:
    """Write a data folder. Omitted tables are written as empty tables."""
    for name in (*TABLES, *INPUT_SCHEMAS):
        for file_index in range(files):
            append_parquet_file(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)


def _comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each normalized row."""
    return Counter(
        map(_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected, label: str = "") -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"{label} surplus: {unexpected}, missing: {missing}"


def assert_same_catalog(actual: Catalog, expected: dict) -> None:
    for name in TABLES:
        assert_same_rows(actual[name], expected[name], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's expected result, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def assert_matches_sql(spark: SparkSession, job: Callable, folder: str) -> None:
    expected = connect_duckdb(folder).execute(get_reference_sql(job))
    actual = job(spark, folder)
    assert actual.columns == [
        column[0] for column in expected.description
    ], actual.columns
    assert_same_rows(actual, expected.fetchall())
