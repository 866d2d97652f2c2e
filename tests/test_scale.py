"""Test plans and partition sizes with auto-broadcast disabled and a third of the rows on one key."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import Catalog
from shelfspark.cli import discover_jobs
from shelfspark.operators.joins import skew_join
from shelfspark.operators.ordering import ORDINAL_SLICE_BITS, with_sparse_ordinal
from shelfspark.operators.pagerank import NeighbourAggregator
from shelfspark.plans import coauthors, summaries
from shelfspark.queries import reports

ROW_COUNT = 90_000


@pytest.fixture
def like_a_cluster(configure):
    """Lower Spark's thresholds so that small tables get the same query plans as large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


def generate_df(spark, num_rows: int, **column_exprs: str) -> DataFrame:
    df = spark.range(num_rows, numPartitions=16)
    return df.selectExpr(*[f"{expr} AS {name}" for name, expr in column_exprs.items()])


@pytest.fixture
def skewed(spark) -> Catalog:
    skewed_key = "string(if(id % 3 = 0, 0, id % 9000))"
    return Catalog.of(
        spark,
        works=generate_df(
            spark, 9000, wid="string(id)", title="'Ash'", first_publish_date="''"
        ),
        editions=generate_df(
            spark,
            ROW_COUNT,
            isbn10="md5(string(id))",
            wid=skewed_key,
            publish_date="''",
        ),
        work_authors=generate_df(spark, 9000, wid="string(id)", aid=skewed_key),
    )


def largest_partition_share(df: DataFrame, partition_id=None) -> float:
    partition_id = F.spark_partition_id() if partition_id is None else partition_id
    sizes = [
        size
        for _, size in df.groupBy(partition_id).agg(F.count(F.hash("*") / 2)).collect()
    ]
    return max(sizes) / sum(sizes)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_to_aggregate_splits_hot_key(skewed, like_a_cluster):
    editions_df = skewed.editions
    counts_df = editions_df.groupBy("wid").count()
    assert largest_partition_share(editions_df.join(counts_df, "wid")) > 0.33
    assert largest_partition_share(skew_join(editions_df, counts_df, "wid")) < 0.05


def test_neighbour_aggregator_scales_linearly_for_large_overlapping_works(spark):
    def count_stored_rows(num_authors: int) -> int:
        members_df = generate_df(
            spark, 8 * num_authors, group="id % 8", node="id DIV 8"
        )
        aggregator = NeighbourAggregator(
            members_df.filter("pmod(hash(group, node), 3) > 0")
        )
        return sum(df.count() for df in aggregator.tables.values())

    assert count_stored_rows(8000) < 2.1 * count_stored_rows(4000) < 100_000


def test_sparse_ordinal_splits_hot_key_across_partitions(skewed, like_a_cluster):
    ordinal_df = with_sparse_ordinal(skewed.editions, ["wid", "isbn10"])
    assert (
        largest_partition_share(ordinal_df, F.shiftright("tick", ORDINAL_SLICE_BITS))
        < 0.05
    )


def test_rankings_apply_partial_limit_before_shuffle(skewed, like_a_cluster, capsys):
    plan = get_query_plan(summaries.more_by_author(skewed, 3), capsys)
    assert "row_number(), 4, Partial" in plan and "row_number(), 3, Partial" in plan


def test_work_with_many_authors_avoids_pair_explosion(spark):
    # Enumerating the author pairs for this one work would produce 900 million rows.
    links_df = generate_df(
        spark, ROW_COUNT, wid="string(if(id % 3 = 0, -1, id DIV 3))", aid="string(id)"
    )
    scores_df = (
        coauthors.author_influence(links_df)
        .groupBy("coauthor_count")
        .agg(F.avg("score"))
    )
    assert dict(scores_df.collect()) == pytest.approx({1: 1.0, ROW_COUNT // 3 - 1: 1.0})
    assert coauthors.coauthor_distance(links_df, "0").count() == ROW_COUNT // 3
    assert (
        coauthors.coauthor_circles(links_df).agg(F.max("circle_size")).first()[0]
        == ROW_COUNT // 3
    )


def test_large_overlapping_works_avoid_pair_explosion(spark):
    links_df = generate_df(
        spark, 40_000, wid="string(id % 2)", aid="string(id DIV 2 + id % 2 * 10000)"
    )
    counts_df = coauthors.author_influence(links_df).groupBy("coauthor_count").count()
    assert dict(counts_df.collect()) == {19_999: 20_000, 29_999: 10_000}


@pytest.mark.parametrize(
    ("job", "pushed", "read"),
    [
        (reports.rating_by_id, "EqualTo(rid,1)", "struct<rid:bigint,"),
        (
            reports.works_with_format,
            "EqualTo(type,paperback)",
            "struct<isbn10:string,wid:string>",
        ),
        (
            reports.works_published_after,
            "GreaterThan(first_publish_date",
            "struct<title:string,",
        ),
        (
            reports.works_with_rating,
            "EqualTo(avg_rating,2.50)",
            "struct<wid:string,title:string>",
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, capsys, job, pushed, read
):
    plan = get_query_plan(job(spark, tiny_dir), capsys)
    assert pushed in plan and f"ReadSchema: {read}" in plan


def test_reports_avoid_cross_joins_python_udfs_and_unguarded_broadcasts(
    spark, tiny_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # This job broadcasts the authors matching one name, after checking their row count.
    broadcast_job = reports.required_author_pairs
    for name, job in discover_jobs().items():
        if job.__module__.endswith(("reports", "summaries")) and name != "report_suite":
            plan = get_query_plan(job(spark, tiny_dir), capsys)
            assert not any(
                operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
            ), name
            assert ("BroadcastExchange" in plan) == (job is broadcast_job), name
