"""Cascading deletes from parent rows to their dependent rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.text import format_key
from shelfspark.operators.joins import skew_join, union_all
from shelfspark.plans.edits import is_edit
from shelfspark.schema import AUTHORS, EDITIONS, TABLES, WORKS, Table
from shelfspark.scratch import materialize
from shelfspark.session import map_concurrently


def delete_requests(edits: DataFrame) -> DataFrame:
    """Return (table_name, row_key) for each requested delete. Supports streaming input."""
    return edits.filter(is_edit("delete")).select("table_name", "row_key").dropna()


class CascadeDelete:
    """Finds the rows removed by delete requests, following the declared parent-child relationships.

    Only an existing row triggers a cascade, so a request for an unknown key does not delete orphans.
    """

    def __init__(self, catalog: Catalog, requests: DataFrame):
        self._catalog = catalog
        self._requests = requests
        self._removed_parents: dict[Table, DataFrame] = {}
        for level in ((AUTHORS, WORKS), (EDITIONS,)):
            deleted_keys = map_concurrently(
                catalog.spark, lambda table: materialize(self._find(table)), level
            )
            self._removed_parents.update(zip(level, deleted_keys))

    def _find(self, table: Table) -> DataFrame:
        """Return the keys removed from a directly deletable table, with a ``direct`` flag."""
        df, (key,) = self._catalog[table.name], table.key
        table_requests = self._requests.filter(F.col("table_name") == table.name)
        direct_deletes = df.join(
            table_requests.select(F.col("row_key").alias(key)).distinct(),
            key,
            "left_semi",
        )
        all_deletes = [
            direct_deletes.withColumn("direct", F.lit(True)),
            *self._orphaned(table),
        ]
        return (
            union_all(all_deletes)
            .groupBy(key)
            .agg((F.count("direct") > 0).alias("direct"))
        )

    def _orphaned(self, table: Table) -> Iterator[DataFrame]:
        """Yield newly orphaned rows per parent table, each only under its first deleted parent."""
        df = self._catalog[table.name]
        for index, parent in enumerate(table.parents):
            orphans = skew_join(
                df, self._removed_parents[parent], parent.key, "left_semi"
            )
            for prior_parent in table.parents[:index]:
                orphans = skew_join(
                    orphans,
                    self._removed_parents[prior_parent],
                    prior_parent.key,
                    "left_anti",
                )
            yield orphans

    def removals(self) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield (table names, keys) pairs that identify the rows to delete from those tables."""
        for owner, deleted_keys in self._removed_parents.items():
            table_names = [
                name for name, table in TABLES.items() if owner in self._owners(table)
            ]
            yield table_names, deleted_keys.select(*owner.key)

    def _owners(self, table: Table) -> tuple[Table, ...]:
        return (table,) if table in self._removed_parents else table.parents

    def removed_rows(self) -> DataFrame:
        """Return (table_name, row_key, cause) for each deleted row."""
        return union_all(map(self._removed_from, TABLES.values()))

    def _removed_from(self, table: Table) -> DataFrame:
        deleted_keys = self._removed_parents.get(table)
        if deleted_keys is None:
            deleted_keys = union_all(self._orphaned(table)).select(
                *table.key, F.lit(False).alias("direct")
            )
        return deleted_keys.select(
            F.lit(table.name).alias("table_name"),
            format_key(table.key).alias("row_key"),
            F.when(F.col("direct"), "direct").otherwise("cascade").alias("cause"),
        )
