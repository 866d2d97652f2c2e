"""Machine learning jobs that infer attributes missing from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.learning import author_matching, bio_themes, edition_kind, work_rating
from shelfspark.learning.bio_themes import ThemeSettings
from shelfspark.sources.folder import DataFolder


def predict_edition_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each edition is digital, to classify ISBNs with no format."""
    return edition_kind.predict_edition_kind(DataFolder(spark, data_dir))


def predict_work_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every work, to provide estimates for unrated works."""
    return work_rating.predict_work_rating(DataFolder(spark, data_dir))


def cluster_author_bios(
    spark: SparkSession,
    data_dir: str,
    themes: int = 8,
    settings: ThemeSettings = ThemeSettings(),
) -> DataFrame:
    """Cluster authors into themes based on their biographies."""
    return bio_themes.cluster_author_bios(DataFolder(spark, data_dir), themes, settings)


def match_author_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate author records by name similarity and shared works or texts."""
    return author_matching.match_author_records(DataFolder(spark, data_dir))
