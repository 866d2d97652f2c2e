"""Restore or merge a text dump into a store. Invalid lines are quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfspark.catalog import Catalog
from shelfspark.operators.ordering import number_rows
from shelfspark.plans.restore import ValidatedDump, get_rows_to_merge
from shelfspark.plans.views import define_views
from shelfspark.schema import SERIAL_TABLES, TABLES, Table
from shelfspark.scratch import temporary_tables
from shelfspark.session import run_concurrently, map_concurrently
from shelfspark.sources.dump import TableNames
from shelfspark.sources.store import Snapshot, Store

BLOCKS = "dump_blocks"
OUTCOMES = "dump_outcomes"
QUARANTINE = "dump_quarantine"


def restore_dump(
    store: Store, lines: DataFrame, table_names: TableNames | None = None
) -> Snapshot:
    """Restore the dump's valid rows into a new store and define the views on it.

    Each id sequence resumes after the greater of its dumped counter and its highest restored id.
    ``OUTCOMES`` records the result for every dump row, and ``QUARANTINE`` holds the invalid lines.
    ``BLOCKS`` shows which blocks were skipped, have mismatched columns or were truncated.
    """
    transaction = store.begin()
    if transaction.base.version > 0:
        raise FileExistsError(
            f"{store.root} holds a catalogue already; merge the dump instead."
        )

    with temporary_tables(store.spark):
        dump = ValidatedDump(lines, table_names)
        restored = dump.restored()
        outputs = {
            **restored.tables(),
            OUTCOMES: dump.outcomes(),
            QUARANTINE: dump.quarantine(),
        }
        outputs[BLOCKS] = dump.blocks.audit()

        def restore_id_sequence(table: Table) -> None:
            transaction.set_last_id(
                table, max(dump.blocks.counter(table), restored.last_id(table))
            )

        run_concurrently(
            store.spark,
            *[partial(transaction.append, name, df) for name, df in outputs.items()],
            *[partial(restore_id_sequence, table) for table in SERIAL_TABLES],
        )
    snapshot = transaction.commit()
    define_views(snapshot)
    return snapshot


def merge_dump(
    store: Store, lines: DataFrame, table_names: TableNames | None = None
) -> tuple[Snapshot, Catalog]:
    """Insert valid dump rows that are missing from the catalogue, leaving existing rows unchanged.

    Inserted ratings and biographies get new ids. Returns the new snapshot and all valid dump rows.
    """
    transaction = store.begin()
    existing = transaction.base
    dump = ValidatedDump(lines, table_names)
    incoming = dump.restored()

    def merge_table(table_name: str) -> None:
        table = TABLES[table_name]
        new_rows = get_rows_to_merge(incoming[table_name], existing[table_name], table)
        if table.serial:
            sort_cols = [table.serial, *table.unique]
            numbered_rows = number_rows(
                new_rows, sort_cols, table.serial, existing.last_id(table)
            )
            transaction.append_numbered(table, numbered_rows)
        else:
            transaction.append(table_name, new_rows)

    with temporary_tables(store.spark):
        transaction.replace(QUARANTINE, dump.quarantine())
        map_concurrently(store.spark, merge_table, TABLES)
    return transaction.commit(), incoming
