"""Test that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shelfspark.plans.estimates import find_heavy_hitters
from shelfspark.queries import summaries
from shelfspark.queries.common_sql import extract_year
from tests.helpers import connect_duckdb


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def values(folder: str, sql: str) -> list:
    rows = connect_duckdb(folder).execute(sql).fetchall()
    return sorted(value for (value,) in rows if value is not None)


def test_approx_works_per_year_is_within_tolerance(spark, folder):
    sql = f"""
        SELECT {extract_year("publish_date")} AS year, count(*), count(DISTINCT wid) FROM editions
        WHERE year IS NOT NULL GROUP BY year ORDER BY year"""
    exact = connect_duckdb(folder).execute(sql).fetchall()
    estimated = sorted(summaries.approx_works_per_year(spark, folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    expected_counts = pytest.approx([row[2] for row in exact], rel=0.05, abs=2)
    assert [row[2] for row in estimated] == expected_counts


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    measures = {
        "avg_rating": values(folder, "SELECT avg_rating::DOUBLE FROM ratings"),
        "cnt": values(folder, "SELECT cnt FROM ratings"),
        "isbns_per_work": values(folder, "SELECT count(*) FROM editions GROUP BY wid"),
    }
    rows = summaries.approx_catalog_quantiles(spark, folder).collect()
    assert len(rows) == 6 * sum(map(bool, measures.values()))
    for measure, percentile, count, estimate in rows:
        exact = measures[measure]
        min_rank = bisect_left(exact, estimate) + 1
        max_rank = bisect_right(exact, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(exact) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_heavy_hitters(estimates: dict, keys: list) -> None:
    counts, total = Counter(keys), len(keys)
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_approx_dominant_keys_finds_heavy_hitters(spark, folder):
    rows = summaries.approx_dominant_keys(spark, folder).collect()
    for source in ("editions.wid", "work_authors.aid", "responses.request_key"):
        estimates = {
            key: estimate for column, key, estimate in rows if column == source
        }
        assert_heavy_hitters(
            estimates, values(folder, f"SELECT {source} FROM {source.split('.')[0]}")
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    keys_df = spark.range(200_000, numPartitions=100).selectExpr(key_expr)
    estimates = {
        row.key_value: row.row_estimate
        for row in find_heavy_hitters({"k": keys_df}, 0.01).collect()
    }
    assert_heavy_hitters(estimates, [row[0] for row in keys_df.collect()])
