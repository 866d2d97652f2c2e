"""Summaries, rankings and estimates over the whole catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import estimates, summaries
from shelfspark.queries.outputs import resolve_output_folder
from shelfspark.sources.folder import DataFolder
from shelfspark.workflows.reporting import save_json_lines


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate work, format, rating and biography statistics into one row per author."""
    return summaries.author_profiles(DataFolder(spark, data_dir))


def work_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save one denormalized JSON record per work, for a catalogue front end."""
    data = DataFolder(spark, data_dir)
    return save_json_lines(
        summaries.work_cards(data), resolve_output_folder(data, out_dir)
    )


def parse_publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each edition's free-text publication date into year, month and day."""
    return summaries.parse_publish_dates(DataFolder(spark, data_dir).editions)


def formats_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count editions by decade and digital/physical type, with totals."""
    return summaries.formats_by_decade(DataFolder(spark, data_dir))


def format_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each format's spelling variants to show what an exact-match search misses."""
    return summaries.format_spellings(DataFolder(spark, data_dir))


def top_works_per_author(
    spark: SparkSession, data_dir: str, min_votes: int = 5, count: int = 3
) -> DataFrame:
    """Return each author's highest-rated works."""
    return summaries.top_works_per_author(DataFolder(spark, data_dir), min_votes, count)


def more_by_author(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """For each work, return the top other works that share an author, ranked by vote count."""
    return summaries.more_by_author(DataFolder(spark, data_dir), count)


def approx_works_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct works with an edition published in each year."""
    return estimates.works_per_year(DataFolder(spark, data_dir).editions)


def approx_catalog_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of ratings, vote counts and ISBNs per work."""
    return estimates.catalog_quantiles(DataFolder(spark, data_dir), percents)


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find approximate heavy hitters among work ids, author ids and request keys."""
    data = DataFolder(spark, data_dir)
    table_keys = {"editions": "wid", "work_authors": "aid", "responses": "request_key"}
    columns = {
        f"{name}.{column}": data[name].select(column)
        for name, column in table_keys.items()
    }
    return estimates.find_heavy_hitters(columns, share)
