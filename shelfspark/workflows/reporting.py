"""Write reports to files. Output folders must not already exist; nothing is overwritten."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.plans import reports
from shelfspark.plans.integrity import require_valid_isbns, with_isbn_validity
from shelfspark.plans.views import define_author_view
from shelfspark.scratch import bucketed, materialize, temporary_tables
from shelfspark.session import run_concurrently, map_concurrently
from shelfspark.sources.files import get_input_size_bytes

_ISBN_TABLES = ("editions", "digital_editions", "physical_editions")
# Small enough for a task to sort in memory, even if each row compresses to five bytes.
_BUCKET_ROWS = 1_000_000
_BUCKET_BYTES = 5 * _BUCKET_ROWS


@dataclass(frozen=True)
class ReportParameters:
    """Query parameters for the standard reports."""

    date_text: str
    rid: int
    min_works: int
    physical_type: str
    average: Decimal
    first_wid: str
    second_wid: str
    aid: str
    author_name: str


def save(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write rows as Parquet and return a DataFrame over the written files."""
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def save_json_lines(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as JSON Lines, keeping null fields, and return a DataFrame over the files."""
    rows.write.json(folder, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(folder, mode="FAILFAST")


def _with_tables(catalog: Catalog, tables: dict[str, DataFrame]) -> Catalog:
    return Catalog(
        catalog.spark, lambda name: tables[name] if name in tables else catalog[name]
    )


def _estimate_bucket_count(rows: DataFrame) -> float:
    """Estimate the bucket count from input file size, counting rows only if there are no files."""
    size_bytes = get_input_size_bytes(rows)
    return (
        rows.count() / _BUCKET_ROWS
        if size_bytes is None
        else size_bytes / _BUCKET_BYTES
    )


def bucket_by_isbn(catalog: Catalog) -> Catalog:
    """Return the catalogue with edition tables bucketed by ISBN, so joins share one shuffle."""
    spark = catalog.spark
    tables = [catalog[name] for name in _ISBN_TABLES]
    estimated_buckets = sum(map_concurrently(spark, _estimate_bucket_count, tables))
    n_buckets = max(spark.sparkContext.defaultParallelism, ceil(estimated_buckets))
    bucketed_dfs = map_concurrently(
        spark, lambda rows: bucketed(rows, "isbn10", n_buckets), tables
    )
    return _with_tables(catalog, dict(zip(_ISBN_TABLES, bucketed_dfs)))


def _prefilter_table(catalog: Catalog, name: str, condition: Column) -> Catalog:
    """Return the catalogue with one table filtered by ``condition`` and materialized for reuse."""
    return _with_tables(catalog, {name: materialize(catalog[name].filter(condition))})


def build_standard_reports(
    catalog: Catalog,
    params: ReportParameters,
    by_isbn: Catalog | None = None,
    by_wids: Catalog | None = None,
    by_author: Catalog | None = None,
) -> dict[str, DataFrame]:
    """Return the standard reports, keyed by name.

    Reports that join on ISBN read from ``by_isbn`` if provided; see ``bucket_by_isbn``. Similarly,
    ``by_wids`` may be prefiltered to the author links of the two requested works, and ``by_author``
    to the authors with the requested name.
    """
    by_isbn = by_isbn or catalog
    by_wids = by_wids or catalog
    by_author = by_author or catalog
    wids = params.first_wid, params.second_wid
    return {
        "works_published_after": reports.works_published_after(
            catalog, params.date_text
        ),
        "rating_by_id": reports.rating_by_id(catalog, params.rid),
        "isbn_count_per_work": reports.isbn_count_per_work(catalog),
        "prolific_authors": reports.prolific_authors(catalog, params.min_works),
        "work_editions_by_title": reports.work_editions_by_title(catalog),
        "edition_digital_inner": reports.editions_with_digital(by_isbn, "inner"),
        "edition_digital_left": reports.editions_with_digital(by_isbn, "left"),
        "edition_digital_right": reports.editions_with_digital(by_isbn, "right"),
        "edition_digital_full": reports.editions_with_digital(by_isbn, "full"),
        "unrated_works": reports.unrated_works(catalog),
        "works_with_format": reports.works_with_format(by_isbn, params.physical_type),
        "works_with_rating": reports.works_with_rating(catalog, params.average),
        "shared_authors": reports.shared_authors(by_wids, *wids),
        "either_authors": reports.either_authors(by_wids, *wids),
        "either_authors_bag": reports.get_credits_for_works(by_wids, *wids),
        "other_works": reports.other_works(catalog, params.aid, params.first_wid),
        "edition_overlap": reports.edition_overlap(by_isbn),
        "edition_coverage": reports.edition_coverage(by_isbn),
        "divide_by_author_name": reports.divide_by_author_name(
            by_author, params.author_name
        ),
    }


def save_reports(
    catalog: Catalog, params: ReportParameters, folder: str
) -> dict[str, DataFrame]:
    """Write each standard report to ``<folder>/<name>`` and return DataFrames over the files.

    A catalogue lists each table's files once, so all reports see a consistent state. Also defines
    the ``db_workauthors`` view for the requested author.
    """
    define_author_view(catalog, params.aid)
    with temporary_tables(catalog.spark):
        is_requested_work = F.col("wid").isin(params.first_wid, params.second_wid)
        prepared_catalogs = run_concurrently(
            catalog.spark,
            lambda: bucket_by_isbn(catalog),
            lambda: _prefilter_table(catalog, "work_authors", is_requested_work),
            lambda: _prefilter_table(
                catalog, "authors", F.col("name") == params.author_name
            ),
        )
        report_dfs = build_standard_reports(catalog, params, *prepared_catalogs)

        def save_report(name: str) -> DataFrame:
            return save(report_dfs[name], f"{folder}/{name}")

        return dict(
            zip(report_dfs, map_concurrently(catalog.spark, save_report, report_dfs))
        )


def partition_by_isbn_validity(
    editions: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Write editions to ``valid=true`` and ``valid=false`` partitions and read them back.

    With ``strict``, any invalid ISBN raises InvalidIsbnError before anything is written.
    """
    if strict:
        require_valid_isbns(editions)
    return save(with_isbn_validity(editions), folder, partition_by="valid")
