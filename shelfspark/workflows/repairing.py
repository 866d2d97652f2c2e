"""Repair tables that were written without enforcing primary and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.schema import DEPENDENCY_LEVELS, WORK_AUTHORS, Table
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.session import map_concurrently
from shelfspark.sources.store import Snapshot, Store, Transaction


def deduplicate_links(store: Store) -> None:
    """Deduplicate work-author links. Commits only if duplicates are found."""
    transaction = store.begin()
    link_counts = transaction.base.work_authors.groupBy(*WORK_AUTHORS.key).count()
    duplicates = link_counts.filter(F.col("count") > 1)
    if not duplicates.isEmpty():
        transaction.upsert("work_authors", duplicates, WORK_AUTHORS.key)
        transaction.commit()


def drop_orphans(store: Store) -> Snapshot:
    """Delete rows whose parent is missing, cascading to their children, in one commit."""
    transaction = store.begin()
    with temporary_tables(store.spark):
        for child_tables in DEPENDENCY_LEVELS[1:]:
            _drop_orphans_from_tables(transaction, child_tables)
    return transaction.commit()


def _drop_orphans_from_tables(
    transaction: Transaction, tables: tuple[Table, ...]
) -> None:
    snapshot = transaction.preview()

    def find_orphan_keys(table: Table, parent: Table) -> DataFrame:
        foreign_keys = snapshot[table.name].select(*parent.key).distinct()
        return materialize(
            foreign_keys.join(snapshot[parent.name], list(parent.key), "left_anti")
        )

    def delete_orphans(table: Table) -> None:
        transaction.delete(
            table.name, *[find_orphan_keys(table, parent) for parent in table.parents]
        )

    map_concurrently(transaction.spark, delete_orphans, tables)
