"""The co-authorship network. Two authors are co-authors if both are linked to the same work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.graph import shortest_distances, connected_components
from shelfspark.operators.joins import skew_join
from shelfspark.operators.pagerank import pagerank
from shelfspark.operators.pairs import pairs_within


def coauthor_pairs(work_authors: DataFrame) -> DataFrame:
    """For each pair of co-authors, count the works linked to both and to either."""
    work_authors = work_authors.distinct()
    pairs = pairs_within(work_authors, "wid", "aid").groupBy("first", "second").count()
    pairs = pairs.toDF("aid_1", "aid_2", "shared_works")
    work_counts = work_authors.groupBy("aid").count()
    for suffix in ("1", "2"):
        pairs = skew_join(
            pairs, work_counts.toDF(f"aid_{suffix}", f"works_{suffix}"), f"aid_{suffix}"
        )
    union_size = F.col("works_1") + F.col("works_2") - F.col("shared_works")
    return pairs.select(
        "aid_1", "aid_2", "shared_works", union_size.alias("either_works")
    )


def coauthor_circles(work_authors: DataFrame) -> DataFrame:
    """Return each author's connected component, identified by its lowest aid, and its size."""
    components = connected_components(work_authors, "wid", "aid")
    return (
        work_authors.select("aid")
        .distinct()
        .join(components, "aid", "left")
        .select(
            "aid",
            F.coalesce("root", "aid").alias("circle_aid"),
            F.coalesce("size", F.lit(1)).alias("circle_size"),
        )
    )


def coauthor_distance(work_authors: DataFrame, aid: str) -> DataFrame:
    """Return the shortest path length, in co-authorships, from ``aid`` to each reachable author."""
    return shortest_distances(work_authors, "wid", "aid", start=aid)


def author_influence(work_authors: DataFrame) -> DataFrame:
    """Compute the PageRank of each author who has a co-author, within 1% of its exact value."""
    return pagerank(work_authors, "wid", "aid").withColumnRenamed(
        "degree", "coauthor_count"
    )
