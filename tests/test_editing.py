"""Test edit workflows against the sequential reference implementation, using synthetic logs."""

import json
from datetime import UTC, datetime

import pytest

from shelfspark import DataFolder, Store
from shelfspark.plans.edits import parse_edits
from shelfspark.plans.integrity import find_orphans
from shelfspark.schema import RATINGS
from shelfspark.workflows import editing
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    to_multiset,
    table,
    write_data_folder,
)
from tests.messy_data import generate_conflicting_edits
from tests.one_at_a_time import SequentialCatalog

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
ISBN = "000000001X"


def build_edit_log(*edits: tuple) -> list[tuple]:
    return [
        (
            edit_id,
            NOON,
            op,
            table_name,
            key,
            json.dumps(payload[0]) if payload else None,
        )
        for edit_id, (op, table_name, key, *payload) in enumerate(edits, 1)
    ]


@pytest.fixture
def edits(spark, messy_dir):
    return DataFolder(spark, messy_dir)["catalog_edits"]


def assert_matches_sequential_replay(
    snapshot, initial_tables: dict, edit_log: list[tuple]
) -> None:
    expected = SequentialCatalog(initial_tables)
    outcomes = expected.replay(edit_log)
    assert_same_rows(snapshot[editing.OUTCOMES], outcomes.items())
    assert_same_catalog(snapshot, expected.tables)
    assert snapshot.last_id(RATINGS) == expected.last_rid
    rejected_ids = [
        (edit_id,)
        for edit_id, outcome in outcomes.items()
        if outcome in ("invalid", "refused")
    ]
    assert_same_rows(snapshot[editing.REJECTED_EDITS].select("edit_id"), rejected_ids)


def test_replay_matches_sequential_reference(messy, messy_store, edits):
    assert_matches_sequential_replay(
        editing.replay_edits(messy_store, edits), messy, messy["catalog_edits"]
    )


def test_replay_handles_many_conflicting_edits(
    spark, messy, messy_store, many_partitions
):
    edit_log = generate_conflicting_edits(seed=5)
    snapshot = editing.replay_edits(
        messy_store, table(spark, "catalog_edits", edit_log)
    )
    assert_matches_sequential_replay(snapshot, messy, edit_log)


def test_replay_is_incremental_and_idempotent(messy, messy_store, edits):
    for edits_df in (edits.filter("edit_id < 600"), edits, edits):
        snapshot = editing.replay_edits(messy_store, edits_df)
    assert_matches_sequential_replay(snapshot, messy, messy["catalog_edits"])


def test_work_delete_cascades_to_editions_linked_at_delete_time(spark, tmp_path):
    initial_tables = {
        "works": [("W1", "Ash", None), ("W2", "Elm", None)],
        "editions": [(ISBN, "W1", "1987")],
        "digital_editions": [(ISBN, "ebook")],
    }
    steps = [
        (("insert", "editions", ISBN, {"wid": "W2"}), "ignored"),
        (("update", "editions", ISBN, {"wid": "W2"}), "applied"),
        (("delete", "works", "W1"), "applied"),
        (("update", "editions", ISBN, {"wid": "W1"}), "refused"),
        (("delete", "works", "W2"), "applied"),
        (("insert", "works", "W2", {"title": "Elm again"}), "applied"),
        (("update", "editions", ISBN, {"publish_date": "2001"}), "ignored"),
        (("insert", "editions", ISBN, {"wid": "W2"}), "applied"),
    ]
    data = DataFolder(spark, write_data_folder(tmp_path / "data", initial_tables))
    store = Store(spark, str(tmp_path / "store")).start_from(data)
    edits_df = table(
        spark, "catalog_edits", build_edit_log(*[edit for edit, _ in steps])
    )
    snapshot = editing.replay_edits(store, edits_df)
    assert_same_rows(
        snapshot[editing.OUTCOMES], enumerate([outcome for _, outcome in steps], 1)
    )
    assert_same_rows(snapshot.editions, [(ISBN, "W2", None)])
    assert snapshot.digital_editions.isEmpty()


def test_cascade_delete_matches_sequential_deletes(messy, messy_store, edits):
    before = messy_store.latest()
    editing.cascade_delete(messy_store, edits)
    expected = SequentialCatalog(messy)
    expected.replay([edit for edit in messy["catalog_edits"] if edit[2] == "delete"])
    after = messy_store.latest()
    assert after.version == before.version + 1
    assert_same_catalog(after, expected.tables)
    assert to_multiset(find_orphans(after)) <= to_multiset(find_orphans(before))
    assert after.last_id(RATINGS) == before.last_id(RATINGS)


def test_rejected_edits_are_quarantined_once_with_reason(spark, messy_store):
    cases = [
        (("insert", "editions", None, {"wid": "W"}), "null_key"),
        (("insert", "editions", ISBN, []), "bad_payload"),
        (("update", "editions", ISBN.lower(), {}), "invalid_isbn"),
        (("insert", "editions", ISBN, {}), "missing_value"),
        (("update", "editions", ISBN, {"wid": None}), "missing_value"),
        (
            ("update", "editions", ISBN, {"publish_date": "x" * 51}),
            "value_does_not_fit",
        ),
        (("insert", "editions", ISBN, {"wid": "no such work"}), "unknown_work"),
    ]
    edits_df = table(
        spark, "catalog_edits", build_edit_log(*[edit for edit, _ in cases])
    )
    editing.upsert_editions(messy_store, edits_df)
    rejected_df = editing.upsert_editions(messy_store, edits_df)[editing.REJECTED_EDITS]
    assert_same_rows(
        rejected_df.select("edit_id", "reason"),
        enumerate([reason for _, reason in cases], 1),
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (editing.insert_works, "works"),
        (editing.upsert_editions, "editions"),
        (editing.append_ratings, "ratings"),
    ],
)
def test_edit_job_is_idempotent(messy_store, edits, job, name):
    first_snapshot = job(messy_store, edits)
    assert not first_snapshot.written(name).isEmpty()
    assert_same_rows(job(messy_store, edits)[name], first_snapshot[name])


def test_refresh_keeps_one_rating_per_work_with_unique_id(
    spark, messy_dir, messy_store
):
    snapshot = editing.refresh_ratings(
        messy_store, DataFolder(spark, messy_dir)["responses"]
    )
    ratings = snapshot.ratings.collect()
    assert (
        len({row.wid for row in ratings})
        == len({row.rid for row in ratings})
        == len(ratings)
    )
    assert max(row.rid for row in ratings) == snapshot.last_id(RATINGS)
    changes_df = snapshot[editing.RATING_CHANGES]
    assert_same_rows(snapshot.ratings.drop("rid"), changes_df.drop("rid", "change"))


def test_parse_edits_ignores_deeply_nested_unused_field(spark):
    nested_json = "[" * 1100 + "]" * 1100
    payloads = [
        f'{{"note": {nested_json}, "avg_rating": 4{count}}}'
        for count in ("", ', "cnt": null')
    ]
    edit_log = [
        (n, None, "insert", "ratings", "W1", payload)
        for n, payload in enumerate(payloads)
    ]
    parsed_df = parse_edits(table(spark, "catalog_edits", edit_log))
    assert_same_rows(
        parsed_df.select("cnt", "avg_rating", "reason"), [(0, 4, None), (None, 4, None)]
    )
