"""Tests for integrity audits, key lookups and merging duplicate works, using synthetic data."""

import json
from datetime import UTC, datetime

from shelfspark import Catalog, Store
from shelfspark.plans.integrity import find_orphans
from shelfspark.plans.lookups import lookup, get_work_record
from shelfspark.queries import integrity
from shelfspark.workflows import merging
from shelfspark.workflows.publishing import compact, publish
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    make_catalog,
    table,
    write_data_folder,
)


def test_audit_rescans_only_tables_with_violations(spark, tmp_path, monkeypatch):
    tables = {
        "authors": [
            ("A1", "Ada"),
            ("A1", "Ada"),
            ("A2", "Bo"),
            (None, "Cy"),
            (None, "Cy"),
        ],
        "works": [("W1", "Ash", None), ("W2", "", None)],
        "bios": [
            ("A1", 1, None, "OpenLib"),
            ("A1", 2, "", "OpenLib"),
            ("A2", 1, None, "OpenLib"),
        ],
        "editions": [("1", "W1", None), ("2", "W1", None)],
        "digital_editions": [(None, "pdf")],
        "physical_editions": [("1", "paperback")],
    }
    original_save, plans = integrity.save, []

    def capture_plan_and_save(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_save(df, path)

    monkeypatch.setattr(integrity, "save", capture_plan_and_save)
    out_dir = str(tmp_path / "failing")
    counts_df = integrity.audit_stored_tables(
        spark, write_data_folder(tmp_path, tables), out_dir
    )
    # Six scans: two tables with nulls, two with duplicates, and one saved set of duplicate keys
    # for each of the latter.
    assert plans[0].count("Relation [") == 6 and "Aggregate" not in plans[0]
    assert_same_rows(
        counts_df.filter("rule = 'unique'").drop("rule"),
        [
            ("authors", "aid", 5, 2, 2),
            ("works", "wid", 2, 0, 1),
            ("work_authors", "wid|aid", 0, 0, None),
            ("bios", "aid|bid", 3, 0, 1),
            ("bios", "aid|source", 3, 2, 2),
            ("ratings", "rid", 0, 0, None),
            ("editions", "isbn10", 2, 0, 1),
            ("digital_editions", "isbn10", 1, 0, None),
            ("physical_editions", "isbn10", 1, 0, 1),
        ],
    )
    assert_same_rows(
        spark.read.parquet(out_dir),
        [
            *2 * [("authors", "unique", "aid", ["A1", "Ada"])],
            *2 * [("authors", "not_null", "aid", [None, "Cy"])],
            ("bios", "unique", "aid|source", ["A1", "1", None, "OpenLib"]),
            ("bios", "unique", "aid|source", ["A1", "2", "", "OpenLib"]),
            ("digital_editions", "not_null", "isbn10", [None, "pdf"]),
        ],
    )


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_avoids_full_table_scan(spark, tmp_path, many_partitions):
    ids_df = spark.range(8000).selectExpr(
        "id AS rid", "string(id) AS key", "md5(string(id)) AS mixed"
    )
    catalog = Catalog.of(
        spark,
        works=ids_df.selectExpr("key AS wid", "mixed AS title"),
        authors=ids_df.selectExpr("key AS aid", "mixed AS name"),
        ratings=ids_df.selectExpr("rid", "mixed AS wid"),
        editions=ids_df.selectExpr("mixed AS isbn10", "key AS wid"),
        physical_editions=ids_df.selectExpr("key AS isbn10"),
    )
    store = Store(spark, str(tmp_path))
    publish(store, catalog, by_key=True)
    snapshot = compact(store)
    keys = {
        "works": "wid",
        "authors": "aid",
        "editions": "wid",
        "physical_editions": "isbn10",
    }
    results = [lookup(snapshot, name, column, "4711") for name, column in keys.items()]
    for df in [*results, lookup(snapshot, "ratings", "rid", 4711)]:
        assert df.count() == 1 and count_scanned_rows(df) < 8000 / 3


def test_work_record_with_many_editions_is_complete(spark):
    isbns = [f"{number:010d}" for number in range(300)]
    record = {
        "works": [("W1", "Ash", None)],
        "editions": [(isbn, "W1", None) for isbn in isbns],
        "digital_editions": [(isbn, "ebook") for isbn in isbns[::2]],
    }
    catalog = make_catalog(spark, **record, ratings=[(1, "W2", 0, None)])
    actual = get_work_record(catalog, "W1")
    assert_same_catalog(actual, make_catalog(spark, **record).tables())
    assert get_work_record(catalog, "W2").ratings.isEmpty()


def test_merges_duplicates_transitively_across_title_matches_and_redirects(
    spark, tmp_path
):
    titles = {
        "W1": "Ash",
        "W2": "ash",
        "W3": "Elm",
        "W4": "ELM",
        "W5": "Oak",
        "W6": "Yew",
    }
    # W1 and W3 resolve to a work missing from the catalog. W5 and W6 form a redirect cycle,
    # so neither resolves.
    redirects = {"W1": "W8", "W8": "W9", "W3": "W9", "W5": "W6", "W6": "W5"}
    fetched_at = datetime(2025, 3, 1, 12, tzinfo=UTC)
    responses = [
        (response_id, "works", wid, fetched_at, 200, json.dumps({"key": target}))
        for response_id, (wid, target) in enumerate(redirects.items())
    ]
    store = Store(spark, str(tmp_path))
    before = make_catalog(
        spark,
        authors=[("A1", "Ada")],
        works=[(wid, title, None) for wid, title in titles.items()],
        work_authors=[(wid, "A1") for wid in titles],
        ratings=[(1, "W1", 3, None), (2, "W4", 4, None)],
        editions=[("0000000000", "W3", None)],
    )
    publish(store, before)
    merged = merging.merge_duplicate_works(store, table(spark, "responses", responses))
    assert_same_rows(
        merged[merging.MERGED_WORKS], [("W1", "W2"), ("W3", "W2"), ("W4", "W2")]
    )
    assert_same_rows(merged.work_authors, [("W2", "A1"), ("W5", "A1"), ("W6", "A1")])
    assert_same_rows(merged.ratings, [(1, "W2", 3, None), (2, "W2", 4, None)])
    assert_same_rows(merged.editions, [("0000000000", "W2", None)])
    assert find_orphans(merged).isEmpty()
