"""A versioned Parquet store with atomic multi-table commits.

Parquet has no multi-table transactions, so a job writes new files alongside the existing ones and
then commits a small manifest that lists the files of every table::

    <root>/data/<table>/<id>/part-*.parquet
    <root>/versions/0000000001.json

Readers use the latest manifest, so they see all of a job's changes or none. Files are never
overwritten or deleted. The store assumes a single writer; a commit from a stale version fails.

Write cost is proportional to the size of the change: ``delete`` writes only the deleted keys, and
``offer`` only the candidate rows. Both are merged on read until the table is next compacted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from copy import deepcopy
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfspark.catalog import Catalog, conform_to_schema, create_empty_table
from shelfspark.operators.joins import Keys, as_list, skew_join, union_all
from shelfspark.operators.ordering import NumberedRows
from shelfspark.operators.winners import first_by, last_by
from shelfspark.schema import TABLES, Table
from shelfspark.sources.files import HadoopFileSystem
from shelfspark.sources.folder import DataFolder

# Compact a table once it exceeds this many append/delete layers, to keep query plans small.
_MAX_LAYERS = 16


class Store:
    """Versioned tables stored under ``root``. A new store is an empty catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualify(root)

    def latest(self) -> Snapshot:
        names = self.files.names(f"{self.root}/versions")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return self.at(max(versions, default=0))

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version. Version 0 is the empty store."""
        if version == 0:
            return Snapshot(self, 0, {"tables": {}, "written": {}, "properties": {}})
        manifest = self.files.read_text(self.manifest_path(version))
        return Snapshot(self, version, json.loads(manifest))

    def begin(self) -> Transaction:
        return Transaction(self.latest())

    def start_from(self, folder: DataFolder, names: Iterable[str] = TABLES) -> Store:
        """Initialize an empty store from a folder's tables, without copying the data.

        The store references only the files that exist now, which must remain in place until the
        store is compacted. Use ``publish`` to copy them instead. This is a no-op if the store
        already has a committed version.
        """
        transaction = self.begin()
        if transaction.base.version == 0:
            for name in names:
                transaction.declare(
                    name, *map(self.relative, sorted(folder[name].inputFiles()))
                )
            transaction.commit()
        return self

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def relative(self, file_uri: str) -> str:
        """Convert a Spark file URI to a manifest path, stripping the root so the store can move."""
        return re.sub(r"^(\w+):///", r"\1:/", unquote(file_uri)).removeprefix(
            f"{self.root}/"
        )

    def scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        paths = [
            f"{self.root}/{path}" if path.startswith("data/") else path
            for path in paths
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, entry: Mapping) -> DataFrame:
        """Read a table from its manifest entry, which must reference at least one file.

        Each ``earlier`` layer lists data files and ``removed`` keys. Its deletes apply to that
        layer and all preceding layers.
        """
        dfs = []
        for layer in [*entry.get("earlier", []), entry]:
            if layer["paths"]:
                dfs.append(self.scan(entry["schema"], layer["paths"]))
            for schema, paths in layer.get("removed", {}).items():
                df = union_all(dfs)
                keys_df = self.scan(schema, paths)
                dfs = [
                    skew_join(df, keys_df, keys_df.columns, "left_anti").select(
                        df.columns
                    )
                ]
        if dedup_rule := entry.get("winner"):
            deduplicate = last_by if dedup_rule["latest"] else first_by
            return deduplicate(union_all(dfs), dedup_rule["key"], dedup_rule["order"])
        return union_all(dfs)


def _has_files(entry: Mapping | None) -> bool:
    return bool(entry and (entry["paths"] or entry.get("earlier")))


class Snapshot(Catalog):
    """A committed version of the catalog, auxiliary tables such as rejects, and job properties."""

    def __init__(self, store: Store, version: int, manifest: dict):
        super().__init__(store.spark, self._read)
        self.store = store
        self.version = version
        self.manifest = manifest
        self.properties = manifest["properties"]
        self.table_names = list(manifest["tables"])

    def _read(self, name: str) -> DataFrame:
        entry = self.manifest["tables"].get(name)
        if _has_files(entry):
            return self.store.read(entry)
        return create_empty_table(self.spark, TABLES[name])

    def get(self, name: str, like: DataFrame) -> DataFrame:
        """Return an auxiliary table, or an empty DataFrame with ``like``'s schema if absent."""
        return self[name] if name in self.table_names else like.limit(0)

    def written(self, name: str) -> DataFrame:
        """Return only the rows written to a table by this version's commit."""
        schema = self.manifest["tables"][name]["schema"]
        return self.store.scan(schema, self.manifest["written"][name])

    def last_id(self, table: Table) -> int:
        """Return the last issued ID, which may exceed all stored IDs after conflicts or deletes."""
        last_issued_id = self.properties.get(f"last_{table.serial}")
        return super().last_id(table) if last_issued_id is None else last_issued_id


class Transaction:
    """Pending changes to ``base``. Files are written eagerly and become visible on ``commit``.

    Different tables may be modified concurrently from separate threads.
    """

    def __init__(self, base: Snapshot):
        self.base = base
        self.spark = base.spark
        self.properties = dict(base.properties)
        self._store = base.store
        self._tables = deepcopy(base.manifest["tables"])
        self._written: dict[str, list[str]] = {}
        self._deleting = Lock()

    def declare(self, name: str, *paths: str) -> None:
        """Register a catalog table, either empty or backed by existing Parquet files."""
        self._tables[name] = {"schema": TABLES[name].ddl, "paths": list(paths)}

    def _write(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> str:
        path = f"data/{name}/{uuid4().hex}"
        df.write.options(**(options or {})).parquet(f"{self._store.root}/{path}")
        return path

    def append(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Append rows to a table, creating it if needed. ``options`` go to the Parquet writer."""
        if name in TABLES:
            df = conform_to_schema(df, TABLES[name])
        path = self._write(name, df, options)
        entry = self._tables.setdefault(
            name, {"schema": df.schema.toDDL(), "paths": []}
        )
        entry["paths"].append(path)
        self._written.setdefault(name, []).append(path)

    def replace(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the table's contents with ``df``."""
        self._tables.pop(name, None)
        self.append(name, df, options)

    def offer(
        self, name: str, df: DataFrame, key: Keys, order_by: Keys, latest: bool = False
    ) -> None:
        """Append candidate rows to a table that is deduplicated by ``key`` on read.

        Readers see the first row per key by ``order_by``, or the last if ``latest`` is set. The
        write reads no existing rows, is idempotent, and does not depend on arrival order.
        """
        self.append(name, (last_by if latest else first_by)(df, key, order_by))
        self._tables[name]["winner"] = {"key": key, "order": order_by, "latest": latest}

    def delete(self, names: Keys, *key_dfs: DataFrame) -> None:
        """Delete rows matching any of the given keys from one or more tables.

        Each of ``key_dfs`` holds distinct values of its key columns. Later appends are unaffected.
        """
        names = [name for name in as_list(names) if _has_files(self._tables.get(name))]
        for keys_df in key_dfs if names else ():
            schema = ", ".join(map(" ".join, keys_df.dtypes))
            path = self._write("deleted_keys", keys_df)
            if not self._store.scan(schema, [path]).isEmpty():
                for name in names:
                    self._record_delete(name, schema, path)

    def _record_delete(self, name: str, schema: str, path: str) -> None:
        if name in TABLES and (serial := TABLES[name].serial):
            # Record the high-water mark so that the IDs of deleted rows are never reused.
            self.properties.setdefault(
                f"last_{serial}", self.base.last_id(TABLES[name])
            )
        with self._deleting:
            entry = self._tables[name]
            layers = entry.setdefault("earlier", [])
            if entry["paths"]:
                layers.append({"paths": entry["paths"], "removed": {}})
                entry["paths"] = []
            layers[-1]["removed"].setdefault(schema, []).append(path)
            if len(layers) > _MAX_LAYERS:
                entry.update(
                    paths=[self._write(name, self._store.read(entry))], earlier=[]
                )

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.delete(name, df.select(*key))
        self.append(name, df)

    def append_numbered(self, table: Table, numbered: NumberedRows) -> None:
        """Append rows with newly assigned IDs and record the last issued ID."""
        self.append(table.name, numbered.rows)
        self.set_last_id(table, numbered.last)

    def set_last_id(self, table: Table, last_id: int) -> None:
        self.properties[f"last_{table.serial}"] = last_id

    def preview(self) -> Snapshot:
        """Return a snapshot that includes the pending changes, without committing them."""
        manifest = {
            "tables": self._tables,
            "written": self._written,
            "properties": self.properties,
        }
        return Snapshot(self._store, self.base.version + 1, deepcopy(manifest))

    def commit(self) -> Snapshot:
        """Commit atomically. Raises FileExistsError if another writer committed first."""
        snapshot = self.preview()
        path = self._store.manifest_path(snapshot.version)
        self._store.files.create_text(path, json.dumps(snapshot.manifest))
        return snapshot
