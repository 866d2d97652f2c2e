"""Write a full catalogue to a store, with a file layout optimized for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.catalog import Catalog
from shelfspark.plans.views import define_views
from shelfspark.schema import TABLES, Table
from shelfspark.session import map_concurrently
from shelfspark.sources.store import Snapshot, Store, Transaction

_KEY_LAYOUT_PROPERTY = "laid_out_by_key"


def create_catalog(store: Store) -> Snapshot:
    """Create the eight empty tables in a new store. An existing store is left unchanged."""
    transaction = store.begin()
    if transaction.base.version > 0:
        return transaction.base
    for table_name in TABLES:
        transaction.declare(table_name)
    return transaction.commit()


def publish(store: Store, catalog: Catalog, by_key: bool = False) -> Snapshot:
    """Copy all eight tables into the store in one commit and define the views on the new snapshot.

    Works are sorted by title and the other tables by primary key. With ``by_key``, works are also
    sorted by primary key. ``compact`` preserves the layout.
    """
    transaction = store.begin()
    transaction.properties[_KEY_LAYOUT_PROPERTY] = by_key

    def copy_table(table: Table) -> None:
        _write_sorted(transaction, catalog[table.name], table)
        if table.serial:
            transaction.set_last_id(table, catalog.last_id(table))

    map_concurrently(store.spark, copy_table, TABLES.values())
    snapshot = transaction.commit()
    define_views(snapshot)
    return snapshot


def compact(store: Store) -> Snapshot:
    """Rewrite every table into well-sized, store-managed files with deletes applied."""
    transaction = store.begin()
    existing = transaction.base

    def rewrite_table(table_name: str) -> None:
        if table_name in TABLES:
            _write_sorted(transaction, existing[table_name], TABLES[table_name])
        else:
            transaction.replace(table_name, existing[table_name].hint("rebalance"))

    map_concurrently(store.spark, rewrite_table, existing.table_names)
    return transaction.commit()


def _write_sorted(transaction: Transaction, df: DataFrame, table: Table) -> None:
    """Write a table sorted by its lookup column so Parquet statistics can prune most row groups.

    The primary key is included in the sort order so a skewed lookup value can span several files.
    Other key columns get Bloom filters, which also enable row group pruning.
    """
    lookup_col = (
        None if transaction.properties.get(_KEY_LAYOUT_PROPERTY) else table.lookup
    )
    sort_cols = list(dict.fromkeys(filter(None, [lookup_col, *table.key])))
    bloom_cols = {key_table.key[0] for key_table in (table, *table.parents)} - {
        sort_cols[0]
    }
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_cols
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols)
    transaction.replace(table.name, sorted_df, options)
