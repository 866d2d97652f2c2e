"""Output folder and store helpers for the named jobs."""

from __future__ import annotations

from collections.abc import Collection

from shelfspark.schema import TABLES
from shelfspark.scratch import make_unique_path
from shelfspark.sources.folder import DataFolder
from shelfspark.sources.store import Store
from shelfspark.workflows.repairing import deduplicate_links


def resolve_output_folder(data: DataFolder, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a unique path in the cluster's shared folder."""
    return out_dir or make_unique_path(data.spark, "output")


def open_output_store(
    data: DataFolder, out_dir: str | None, tables: Collection[str] = TABLES
) -> Store:
    """Open the store at ``out_dir``, seeding a new store with ``tables`` from the input folder."""
    return Store(data.spark, resolve_output_folder(data, out_dir)).start_from(
        data, tables
    )


def prepare_store_for_load(
    data: DataFolder, out_dir: str | None, tables: Collection[str] = TABLES
) -> Store:
    """Open the output store and deduplicate its seeded links, as loads guarantee unique links."""
    store = open_output_store(data, out_dir, tables)
    if "work_authors" in tables and store.latest().version == 1:
        deduplicate_links(store)
    return store
