"""Data quality checks on the rows of a dump, run before anything is restored.

``rows`` is the output of ``sources.dump.dump_rows``. Each check covers all eight tables in one
scan, and only considers *complete* rows, which have exactly one field per column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.limits import misfit
from shelfspark.functions.text import lookup_value
from shelfspark.operators.winners import first_by
from shelfspark.schema import RATINGS, RATING_DECIMAL, TABLES, WORKS, Field, Table

POSITION_COLUMNS = ["file_name", "line_no"]


def map_dump_fields(table: Table) -> dict[Field, Column]:
    """Map each column in the table's schema to the dump field that holds it."""
    return {field: F.get("fields", index) for index, field in enumerate(table.fields)}


def for_complete_rows(build_expr: Callable[[Table], Column]) -> Column:
    """Return the expression built for each row's table, or null if the row is incomplete."""
    first_table, *other_tables = TABLES.values()
    cases = F.when(_is_complete(first_table), build_expr(first_table))
    for table in other_tables:
        cases = cases.when(_is_complete(table), build_expr(table))
    return cases


def _is_complete(table: Table) -> Column:
    return (F.col("table_name") == table.name) & (F.size("fields") == len(table.fields))


def _find_field_violations(
    rows: DataFrame, check_field: Callable[[Column, Field], Column]
) -> DataFrame:
    def check_all_fields(table: Table) -> Column:
        return F.array(
            [
                check_field(value, field)
                for field, value in map_dump_fields(table).items()
            ]
        )

    violations = F.posexplode(for_complete_rows(check_all_fields)).alias(
        "place", "problem"
    )
    columns = lookup_value(
        F.col("table_name"), {name: TABLES[name].columns for name in TABLES}
    )
    column_name = columns[F.col("place")].alias("column_name")
    return (
        rows.select(*POSITION_COLUMNS, "table_name", violations)
        .filter(F.col("problem").isNotNull())
        .select(*POSITION_COLUMNS, "table_name", column_name, "problem")
    )


def check_not_null(rows: DataFrame) -> DataFrame:
    """Return one row per null in a required column."""
    violations = _find_field_violations(
        rows, lambda value, field: F.when(value.isNull() & field.required, True)
    )
    return violations.drop("problem")


def check_value_limits(rows: DataFrame) -> DataFrame:
    """Return one row per value that violates its column's limits, with the reason in ``problem``."""
    return _find_field_violations(rows, misfit)


def check_unique(rows: DataFrame) -> DataFrame:
    """Return one row per duplicate key, compared as strings. Keys containing a null are skipped."""

    def build_unique_keys(table: Table) -> Column:
        values_by_name = {
            field.name: value for field, value in map_dump_fields(table).items()
        }
        rule_keys = []
        for rule, columns in table.unique_rules.items():
            key = F.array([values_by_name[name] for name in columns])
            rule_keys.append(F.struct(F.lit(rule).alias("rule"), key.alias("key")))
        return F.array(rule_keys)

    return (
        rows.select("table_name", F.inline(for_complete_rows(build_unique_keys)))
        .filter(~F.exists("key", F.isnull))
        .groupBy("table_name", "rule", "key")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "table_name", "rule", F.array_join("key", "|").alias("row_key"), "copies"
        )
    )


def find_all_null_ratings(rows: DataFrame) -> DataFrame:
    """Return the rating rows in which every field is null."""
    all_null_rows = rows.filter(_is_complete(RATINGS) & F.forall("fields", F.isnull))
    null = F.lit(None)
    return all_null_rows.select(
        *POSITION_COLUMNS,
        null.cast("string").alias("wid"),
        null.cast(RATING_DECIMAL).alias("avg_rating"),
    )


def diff_works(rows: DataFrame, works: DataFrame) -> DataFrame:
    """Compare the first dump row of each work with the stored row."""
    wid, title, date = map_dump_fields(WORKS).values()
    dumped = rows.filter(_is_complete(WORKS) & wid.isNotNull()).select(
        *POSITION_COLUMNS, wid.alias("wid"), F.array(title, date).alias("dumped")
    )
    stored = works.select("wid", F.array("title", "first_publish_date").alias("stored"))
    change_type = (
        F.when(F.col("dumped").isNull(), "only_stored")
        .when(F.col("stored").isNull(), "only_dump")
        .when(F.col("dumped") == F.col("stored"), "same")
        .otherwise("changed")
    )
    return stored.join(first_by(dumped, "wid", POSITION_COLUMNS), "wid", "full").select(
        "wid",
        change_type.alias("change"),
        F.col("dumped")[0].alias("dump_title"),
        F.col("dumped")[1].alias("dump_date"),
    )
