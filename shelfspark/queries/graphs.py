"""Graph queries over authors and work records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans import coauthors, fetching
from shelfspark.queries.reports import DEFAULTS
from shelfspark.sources.folder import DataFolder


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the works shared by each pair of co-authors."""
    return coauthors.coauthor_pairs(DataFolder(spark, data_dir).work_authors)


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-authorship graph."""
    return coauthors.coauthor_circles(DataFolder(spark, data_dir).work_authors)


def coauthor_distance(
    spark: SparkSession, data_dir: str, aid: str = DEFAULTS.aid
) -> DataFrame:
    """Return the shortest co-authorship path length from ``aid`` to each reachable author."""
    return coauthors.coauthor_distance(DataFolder(spark, data_dir).work_authors, aid)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank centrality in the co-authorship graph."""
    return coauthors.author_influence(DataFolder(spark, data_dir).work_authors)


def resolve_work_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each work's canonical ID by following the redirect chains of merged records."""
    return fetching.resolve_work_redirects(DataFolder(spark, data_dir)["responses"])


def cluster_works_by_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster work records connected by shared ISBNs to identify merge candidates."""
    data = DataFolder(spark, data_dir)
    return fetching.cluster_works_by_isbn(data.editions, data["responses"])
