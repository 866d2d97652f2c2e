"""Parse plain-text SQL dumps into numbered lines and table rows, and write tables as dumps.

A block of rows runs from a ``COPY`` header to the next header or end marker in the same file.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions import dump_text
from shelfspark.functions.evaluation import prevent_filter_pushdown
from shelfspark.functions.text import lookup_value
from shelfspark.operators.joins import union_all
from shelfspark.schema import TABLES, Table
from shelfspark.scratch import materialize
from shelfspark.session import map_concurrently
from shelfspark.sources.files import HadoopFileSystem

# Blocks are indexed per slice of 2**16 consecutive line numbers within a file.
_LINE_SLICE_BITS = 16
_SLICE_KEY = ["file_name", "slice"]

TableNames = Mapping[str, str]


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file or folder as (file_name, line_no, line), with 1-based line numbers.

    Large files are still read in parallel: each split numbers its own lines, offset by the line
    count of the preceding splits. Files in subfolders are named by their path relative to ``path``.
    """
    root = HadoopFileSystem(spark, path).qualify(path)
    depth = root.partition("://")[2].count("/") if "://" in root else root.count("/")
    root_prefix_pattern = rf"\A\w+:(//[^/]*)?(/[^/]+){{0,{depth}}}/"
    split_key = ["file_path", "split_start"]
    text = F.col("value")
    without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    lines_df = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("tick"),
            without_cr.alias("line"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    line_offset = F.sum("lines").over(file_window) - F.col("last_tick")
    # Spark reports URI-encoded file names, where a plus sign is literal rather than a space.
    file_name = F.regexp_replace("file_path", root_prefix_pattern, "")
    file_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    splits_df = materialize(
        lines_df.groupBy(split_key)
        .agg(F.count("*").alias("lines"), F.max("tick").alias("last_tick"))
        .select(*split_key, line_offset.alias("shift"), file_name.alias("name"))
    )
    return lines_df.join(splits_df, split_key).select(
        F.col("name").alias("file_name"),
        (F.col("tick") + F.col("shift")).alias("line_no"),
        "line",
    )


class DumpBlocks:
    """An index of a dump's block boundaries and sequence values, built in a single pass.

    The index has one row per file slice, holding the markers within and adjacent to it. Lines are
    assigned to blocks by an equi-join, which avoids sorting them, and also avoids a shuffle when
    Spark broadcasts the index. ``table_names`` maps dump table names to catalog table names where
    they differ.
    """

    def __init__(self, lines_df: DataFrame, table_names: TableNames | None = None):
        self._names = {**{name: name for name in TABLES}, **(table_names or {})}
        self._lines = lines_df.withColumn(
            "slice", F.shiftright("line_no", _LINE_SLICE_BITS)
        )
        line = F.col("line")
        marker = F.when(dump_text.is_marker(line), F.struct("line_no", "line"))
        slices_df = self._lines.groupBy(_SLICE_KEY).agg(
            F.sort_array(F.collect_set(marker)).alias("markers"),
            F.collect_set(F.when(dump_text.is_setval(line), line)).alias("counters"),
        )

        def find_marker(index: int, order_by: Column) -> Column:
            window = Window.partitionBy("file_name").orderBy(order_by)
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.last(
                F.try_element_at("markers", F.lit(index)), ignorenulls=True
            ).over(window)

        adjacent = {
            "before": find_marker(-1, F.asc("slice")),
            "after": find_marker(1, F.desc("slice")),
        }
        self._slices = materialize(slices_df.withColumns(adjacent))

    def _spans(self) -> DataFrame:
        """Return one row per block and overlapping slice, with its ``header`` and ``end``."""
        headers = F.posexplode(F.concat(F.array("before"), "markers")).alias(
            "place", "header"
        )
        spans_df = self._slices.select("*", headers).filter(
            F.col("header.line") != dump_text.END_MARKER
        )
        name, columns = dump_text.parse_copy_header(F.col("header.line"))
        return spans_df.select(
            *_SLICE_KEY,
            F.col("header.line_no").alias("header"),
            F.coalesce(F.get("markers", "place"), "after").alias("end"),
            name.alias("dumped_name"),
            lookup_value(name, self._names).alias("table_name"),
            columns.alias("columns"),
        )

    def _in_blocks(self) -> DataFrame:
        is_before_end = F.col("end").isNull() | (
            F.col("line_no") < F.col("end.line_no")
        )
        joined_df = self._lines.join(self._spans(), _SLICE_KEY)
        return joined_df.filter((F.col("line_no") > F.col("header")) & is_before_end)

    def data_lines(self) -> DataFrame:
        """Return (file_name, line_no, table_name, line) for each data line of a catalog table."""
        catalog_lines_df = self._in_blocks().filter(F.col("table_name").isNotNull())
        return catalog_lines_df.select("file_name", "line_no", "table_name", "line")

    def counter(self, table: Table) -> int:
        """Return the dump's highest sequence value for the table's serial column, or 0."""
        seq_names = [
            f"{name}_{table.serial}"
            for name, target in self._names.items()
            if target == table.name
        ]
        seq_name, value = dump_text.parse_setval(F.col("line"))
        statements_df = self._slices.select(F.explode("counters").alias("line"))
        return (
            statements_df.filter(seq_name.isin(seq_names)).agg(F.max(value)).first()[0]
            or 0
        )

    def audit(self) -> DataFrame:
        """Return one row per ``COPY`` header, showing what a restore would skip or misread.

        ``layout`` is ``declared``, ``reordered``, ``other_columns`` or ``unknown_table``, and
        ``ending`` is ``end_mark``, ``next_header`` or ``end_of_file``. ``row_count`` counts the
        block's lines, and ``ragged_rows`` counts those whose field count differs from the header's.
        """
        num_fields = F.regexp_count("line", F.lit("\t")) + 1
        counts = self._in_blocks().groupBy("file_name", "header")
        counts = counts.agg(
            F.count("*").alias("row_count"),
            F.count_if(num_fields != F.size("columns")).alias("ragged_rows"),
        )
        columns_by_table = {name: table.columns for name, table in TABLES.items()}
        expected_columns = lookup_value(F.col("table_name"), columns_by_table)
        layout = (
            F.when(expected_columns.isNull(), "unknown_table")
            .when(F.col("columns") == expected_columns, "declared")
            .when(
                F.sort_array("columns") == F.sort_array(expected_columns), "reordered"
            )
            .otherwise("other_columns")
        )
        ending = (
            F.when(F.col("end").isNull(), "end_of_file")
            .when(F.col("end.line") == dump_text.END_MARKER, "end_mark")
            .otherwise("next_header")
        )
        headers_df = self._spans().filter(
            F.shiftright("header", _LINE_SLICE_BITS) == F.col("slice")
        )
        return headers_df.join(counts, ["file_name", "header"], "left").select(
            "file_name",
            F.col("header").alias("line_no"),
            F.col("dumped_name").alias("table_name"),
            layout.alias("layout"),
            ending.alias("ending"),
            *[
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("row_count", "ragged_rows")
            ],
        )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` column containing the decoded values of each data line."""
    return lines_df.withColumn(
        "fields", prevent_filter_pushdown(dump_text.decode_row(F.col("line")))
    )


def dump_rows(lines_df: DataFrame, table_names: TableNames | None = None) -> DataFrame:
    """Return (file_name, line_no, table_name, fields) per data line, with no casts or validation."""
    return with_fields(DumpBlocks(lines_df, table_names).data_lines()).drop("line")


def write_dump(catalog: Catalog, folder: str) -> None:
    """Write the catalog to a new folder as dump files, in parallel and with no shuffle or sort.

    Each table gets a subfolder, and each file holds one complete block, so the files can be read
    in any order. ``counters.sql`` records the last issued IDs and is written last.
    """
    fs = HadoopFileSystem(catalog.spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)

    def write_table(table: Table) -> str | None:
        blocks_df = _format_blocks(catalog[table.name], table)
        blocks_df.write.option("maxRecordsPerFile", 0).text(f"{folder}/{table.name}")
        return table.serial and dump_text.format_setval(table, catalog.last_id(table))

    setval_statements = filter(
        None, map_concurrently(catalog.spark, write_table, TABLES.values())
    )
    fs.create_text(f"{folder}/counters.sql", "\n".join([*setval_statements, ""]))


def _format_blocks(df: DataFrame, table: Table) -> DataFrame:
    """Encode rows as dump lines, wrapping each partition in a ``COPY`` header and end marker."""
    header = dump_text.format_copy_header(table)
    end_marker = dump_text.END_MARKER

    def wrap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [header]})
        for batch in batches:
            yield pa.record_batch({"line": batch["line"].cast(pa.string())})
        yield pa.record_batch({"line": [end_marker]})

    return df.select(dump_text.encode_row(table).alias("line")).mapInArrow(
        wrap_partition, "line string"
    )


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written by ``write_dump`` as (table_name, line), scanning each file once."""
    is_data_line = ~dump_text.is_marker(F.col("line"))
    return union_all(
        spark.read.text(f"{folder}/{name}", lineSep="\n")
        .select(F.lit(name).alias("table_name"), F.col("value").alias("line"))
        .filter(is_data_line)
        for name in TABLES
    )
