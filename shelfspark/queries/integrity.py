"""Integrity checks for a dump and for the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.profile import count_rows
from shelfspark.plans import audit, dump_checks, integrity
from shelfspark.queries.outputs import (
    resolve_output_folder,
    open_output_store,
    prepare_store_for_load,
)
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.sources.dump import dump_rows
from shelfspark.sources.folder import DataFolder
from shelfspark.workflows import merging
from shelfspark.workflows.repairing import drop_orphans
from shelfspark.workflows.reporting import save, partition_by_isbn_validity


def _read_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_rows(DataFolder(spark, data_dir)["dump_lines"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in a dump."""
    return dump_checks.check_unique(_read_dump_rows(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the required columns of a dump."""
    return dump_checks.check_not_null(_read_dump_rows(spark, data_dir))


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in a dump that exceed their column's maximum length or numeric range."""
    return dump_checks.check_value_limits(_read_dump_rows(spark, data_dir))


def all_null_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating rows in a dump where every column is null."""
    return dump_checks.find_all_null_ratings(_read_dump_rows(spark, data_dir))


def audit_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check unique, not-null and length constraints on the stored tables and save failing rows."""
    # DataFolder lists each table's files once, so all checks read the same files.
    data = DataFolder(spark, data_dir)
    with temporary_tables(spark) as keep:
        duplicate_keys = materialize(audit.repeated_keys(data))
        counts = materialize(audit.rule_counts(data, duplicate_keys))
        save(
            audit.failing_rows(data, duplicate_keys, counts),
            resolve_output_folder(data, out_dir),
        )
        return keep(counts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose foreign key has no matching parent row."""
    return integrity.find_orphans(DataFolder(spark, data_dir))


def repair_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop orphaned rows so the catalogue can load into a database that enforces foreign keys."""
    data = DataFolder(spark, data_dir)
    repaired = drop_orphans(open_output_store(data, out_dir))
    return count_rows(
        "table_name", rows_before=data.tables(), rows_after=repaired.tables()
    )


def validate_isbn10(
    spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Save editions with valid and invalid ISBNs separately; ``strict`` raises on invalid ones."""
    data = DataFolder(spark, data_dir)
    checked = partition_by_isbn_validity(
        data.editions, resolve_output_folder(data, out_dir), strict
    )
    return checked.select("isbn10", "wid", "valid")


def audit_isbn_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs that match the ISBN-10 pattern but have an invalid check digit."""
    return integrity.find_invalid_check_digits(DataFolder(spark, data_dir).editions)


def check_one_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works that do not have exactly one rating row."""
    return integrity.find_rating_count_violations(DataFolder(spark, data_dir))


def duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate works with the same author and title, ignoring title case and spacing."""
    return integrity.duplicate_works(DataFolder(spark, data_dir))


def merge_duplicate_works(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge duplicate or redirected works, reassigning their links, ratings and editions."""
    data = DataFolder(spark, data_dir)
    store = prepare_store_for_load(data, out_dir)
    return merging.build_merge_report(
        merging.merge_duplicate_works(store, data["responses"])
    )


def suspect_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encyclopedia biographies that were probably matched to the wrong author."""
    return integrity.find_suspect_bios(DataFolder(spark, data_dir))
