"""Merge each group of duplicate or redirected works into one canonical record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.operators.graph import component_roots
from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.operators.winners import deduplicate_new_rows
from shelfspark.plans.fetching import resolve_work_redirects
from shelfspark.plans.integrity import duplicate_works
from shelfspark.schema import WORK_AUTHORS
from shelfspark.scratch import temporary_tables
from shelfspark.session import map_concurrently
from shelfspark.sources.store import Snapshot, Store

MERGED_WORKS = "merged_works"

_COUNT_COLUMNS = {
    "work_authors": "link_count",
    "ratings": "rating_count",
    "editions": "isbn_count",
}


def build_merge_mapping(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Return (wid, keep_wid) for each stored work that should be merged into another.

    Two works are connected if they are duplicates under the same author, or if their redirects
    resolve to the same id. Each connected component keeps one canonical work, preferring works that
    are not redirected and then the lowest wid.
    """
    resolved = resolve_work_redirects(responses).withColumnRenamed("request_key", "wid")
    redirected = resolved.filter(~F.col("hops").eqNullSafe(0)).join(
        catalog.works, "wid", "left_semi"
    )
    targets = catalog.works.select("wid", F.col("wid").alias("final_wid"))
    work_targets = union_all([redirected, semi_join(targets, redirected, "final_wid")])
    min_wids = work_targets.groupBy("final_wid").agg(F.min("wid").alias("keep_wid"))
    edges = union_all(
        [skew_join(work_targets, min_wids, "final_wid"), duplicate_works(catalog)]
    )
    groups = component_roots(
        edges.select(F.col("wid").alias("a"), F.col("keep_wid").alias("b"))
    )

    members = groups.toDF("wid", "group")
    flagged = members.join(
        redirected.select("wid", F.lit(True).alias("moved")), "wid", "left"
    )
    canonical = flagged.groupBy("group").agg(
        F.min(F.struct("moved", "wid"))["wid"].alias("keep_wid")
    )
    return (
        skew_join(members, canonical, "group")
        .filter("wid != keep_wid")
        .select("wid", "keep_wid")
    )


def merge_duplicate_works(store: Store, responses: DataFrame) -> Snapshot:
    """Delete duplicate works and reassign their author links, ratings and editions in one commit.

    Author links are deduplicated. ``MERGED_WORKS`` maps each deleted wid to its canonical wid.
    """
    transaction = store.begin()
    existing = transaction.base
    with temporary_tables(store.spark):
        transaction.append(MERGED_WORKS, build_merge_mapping(existing, responses))
    mapping = transaction.preview().written(MERGED_WORKS)
    transaction.delete(["works", *_COUNT_COLUMNS], mapping.select("wid"))

    def reassign_rows(table_name: str) -> None:
        df = skew_join(existing[table_name], mapping, "wid").withColumn(
            "wid", F.col("keep_wid")
        )
        if table_name == WORK_AUTHORS.name:
            df = deduplicate_new_rows(df, existing.work_authors, WORK_AUTHORS.key)
        transaction.append(table_name, df)

    map_concurrently(store.spark, reassign_rows, _COUNT_COLUMNS)
    return transaction.commit()


def build_merge_report(snapshot: Snapshot) -> DataFrame:
    """Return each pre-merge work's canonical wid, group size and current child row counts."""
    mapping = snapshot.written(MERGED_WORKS)
    works = union_all(
        [mapping, snapshot.works.select("wid", F.col("wid").alias("keep_wid"))]
    )
    group_sizes = mapping.groupBy("keep_wid").agg(
        (F.count("*") + 1).alias("group_size")
    )
    indicators = [
        snapshot[name].select("wid", F.lit(1).alias(col))
        for name, col in _COUNT_COLUMNS.items()
    ]
    counts = [F.count(col).alias(col) for col in _COUNT_COLUMNS.values()]
    counts = union_all(indicators).groupBy("wid").agg(*counts)
    report = skew_join(works, group_sizes, "keep_wid", "left").join(
        counts, "wid", "left"
    )
    report = report.fillna({"group_size": 1}).fillna(0)
    return report.select("wid", "keep_wid", "group_size", *_COUNT_COLUMNS.values())
