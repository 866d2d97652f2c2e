"""Validate dump rows for a restore and select the rows to merge into an existing catalogue."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.limits import misfit, stored_value
from shelfspark.operators.joins import with_match_flag, skew_join, union_all
from shelfspark.operators.winners import deduplicate_new_rows
from shelfspark.plans.dump_checks import POSITION_COLUMNS, map_dump_fields
from shelfspark.schema import BIOS, DEPENDENCY_LEVELS, RATINGS, TABLES, Table
from shelfspark.scratch import materialize
from shelfspark.session import map_concurrently
from shelfspark.sources.dump import DumpBlocks, TableNames, with_fields


class ValidatedDump:
    """The rows of a dump, each assigned the first matching validation outcome.

    ``malformed``: the field count differs from the column count. ``null``: a required column is
    null. ``limit``: a value violates its column's type or size limits. ``duplicate``: an earlier
    row that passed those checks has the same key. ``orphan``: a referenced parent row was not
    restored. Otherwise ``restored``.
    """

    def __init__(self, lines: DataFrame, table_names: TableNames | None = None):
        self.blocks = DumpBlocks(lines, table_names)
        # Decode once. Keep only raw lines with escapes; the rest can be rebuilt from their fields.
        escaped_line = F.when(F.col("line").contains("\\"), F.col("line"))
        decoded = with_fields(self.blocks.data_lines()).withColumn("line", escaped_line)
        self._lines = materialize(decoded, partition_by="table_name")
        self._judged: dict[Table, DataFrame] = {}
        for tables in DEPENDENCY_LEVELS:
            self._judged.update(
                zip(tables, map_concurrently(lines.sparkSession, self._judge, tables))
            )

    def _judge(self, table: Table) -> DataFrame:
        """Cast and validate the table's rows; ``defect`` is null for rows that can be restored."""
        typed_columns = [
            stored_value(raw_value, f).alias(f.name)
            for f, raw_value in map_dump_fields(table).items()
        ]
        line = F.coalesce("line", F.array_join("fields", "\t")).alias("line")
        typed_rows = self._lines.filter(F.col("table_name") == table.name).select(
            *POSITION_COLUMNS,
            "table_name",
            line,
            _classify_row_defect(table).alias("defect"),
            *typed_columns,
        )
        position = F.struct(POSITION_COLUMNS)
        df = typed_rows
        for key in table.unique_rules.values():
            duplicate_keys = (
                typed_rows.filter(F.col("defect").isNull())
                .groupBy(*key)
                .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
                .filter(F.col("copies") > 1)
            )
            df = skew_join(df, duplicate_keys, key, "left")
            df = _flag_defect(df, position > F.col("first"), "duplicate").drop(
                "first", "copies"
            )
        for parent in table.parents:
            df = with_match_flag(df, self._restored(parent), parent.key, "has_parent")
            df = _flag_defect(df, ~F.col("has_parent"), "orphan").drop("has_parent")
        return materialize(
            df.withColumn("line", F.when(F.isnotnull("defect"), F.col("line")))
        )

    def _restored(self, table: Table) -> DataFrame:
        return (
            self._judged[table].filter(F.col("defect").isNull()).select(table.columns)
        )

    def restored(self) -> Catalog:
        """Return a catalogue of the typed rows that passed validation."""
        return Catalog(
            self._lines.sparkSession, lambda name: self._restored(TABLES[name])
        )

    def _all_rows(self) -> DataFrame:
        outcome = F.coalesce("defect", F.lit("restored")).alias("outcome")
        validated_dfs = self._judged.values()
        return union_all(
            df.select(*POSITION_COLUMNS, "table_name", outcome, "line")
            for df in validated_dfs
        )

    def outcomes(self) -> DataFrame:
        """Return (file_name, line_no, table_name, outcome) for every row."""
        return self._all_rows().drop("line")

    def quarantine(self) -> DataFrame:
        """Return the outcome and original dump line of each row that failed validation."""
        return self._all_rows().filter(F.col("outcome") != "restored")


def _classify_row_defect(table: Table) -> Column:
    fields = map_dump_fields(table).items()
    violates_not_null = reduce(
        or_, [raw_value.isNull() for field, raw_value in fields if field.required]
    )
    violates_limit = F.coalesce(
        *[misfit(raw_value, field) for field, raw_value in fields]
    ).isNotNull()
    return (
        F.when(F.size("fields") != len(fields), "malformed")
        .when(violates_not_null, "null")
        .when(violates_limit, "limit")
    )


def _flag_defect(df: DataFrame, condition: Column, defect: str) -> DataFrame:
    return df.withColumn("defect", F.coalesce("defect", F.when(condition, defect)))


def get_rows_to_merge(
    candidates: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Return the rows restored from another catalogue that are missing from the existing table.

    Surrogate keys are not comparable across catalogues, so biographies are matched on author and
    source, and a work gets its first candidate rating only if it has no rating yet.
    """
    if table is RATINGS:
        return deduplicate_new_rows(
            candidates, existing.select("wid").distinct(), "wid", "rid"
        )
    return deduplicate_new_rows(
        candidates, existing, BIOS.unique if table is BIOS else table.key
    )
