"""A point-in-time view of the catalogue's eight tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schema import TABLES, Field, Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns, defaulting missing columns and preserving nulls."""
    input_columns = set(df.columns)

    def conform_column(field: Field) -> Column:
        value = (
            F.col(field.name) if field.name in input_columns else F.lit(field.default)
        )
        return value.cast(field.sql_type).alias(field.name)

    return df.select(*map(conform_column, table.fields))


def create_empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return conform_to_schema(spark.range(0), table).limit(0)


def _table_property(name: str) -> property:
    return property(lambda catalog: catalog[name], doc=f"The {name} table.")


class Catalog:
    """Provide lazy access to the catalogue tables by attribute or by name."""

    authors = _table_property("authors")
    works = _table_property("works")
    work_authors = _table_property("work_authors")
    bios = _table_property("bios")
    ratings = _table_property("ratings")
    editions = _table_property("editions")
    digital_editions = _table_property("digital_editions")
    physical_editions = _table_property("physical_editions")

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @staticmethod
    def of(spark: SparkSession, **tables: DataFrame) -> Catalog:
        """Build a catalogue from the given DataFrames. Omitted tables are empty."""
        return Catalog(
            spark,
            lambda name: (
                tables[name]
                if name in tables
                else create_empty_table(spark, TABLES[name])
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @property
    def links(self) -> DataFrame:
        """Return deduplicated ``work_authors`` for queries that count works or authors.

        Parquet does not enforce unique keys, so tables written by other tools may have duplicates.
        """
        return self.work_authors.distinct()

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables in dependency order, parent tables first."""
        return {name: self[name] for name in TABLES}

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's serial column."""
        return self[table.name].agg(F.max(table.serial)).first()[0] or 0
