"""Tests for reading, exporting, restoring and merging database dumps, using synthetic data."""

from collections import defaultdict

import pytest

from shelfspark import DataFolder, Store
from shelfspark.plans.integrity import find_orphans
from shelfspark.schema import BIOS, RATINGS
from shelfspark.sources.dump import DumpBlocks, dump_rows, read_dump_files, write_dump
from shelfspark.workflows import restoring
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    to_multiset,
    make_catalog,
    table,
)
from tests.one_at_a_time import SequentialCatalog


@pytest.fixture
def lines(spark, messy_dir):
    return DataFolder(spark, messy_dir)["dump_lines"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_line_numbers_across_input_splits(
    spark, messy, tmp_path, configure, line_end
):
    file_contents = defaultdict(str)
    for file_name, _, line in sorted(messy["dump_lines"]):
        file_contents[file_name] += line + line_end
    for file_name, text in file_contents.items():
        (tmp_path / file_name).write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(read_dump_files(spark, str(tmp_path)), messy["dump_lines"])


def test_parses_file_with_many_copy_blocks(spark):
    dump_lines, expected = [], []
    for block_index in range(150):
        name = ("authors", "shelf_notes", "works")[block_index % 3]
        start = block_index * 1_000_000
        dump_lines.append(("a.sql", start, f"COPY public.{name} (a, b) FROM stdin;"))
        for offset in (1, 300_000, 700_000):
            dump_lines.append(("a.sql", start + offset, "x\ty"))
            expected += [(start + offset, name)] if name != "shelf_notes" else []
        dump_lines += [
            ("a.sql", start + 700_001, "\\."),
            ("a.sql", start + 999_999, "outside"),
        ]
    dump_lines = table(spark, "dump_lines", [*dump_lines, ("b.sql", 5, "no block")])
    assert_same_rows(dump_rows(dump_lines).select("line_no", "table_name"), expected)
    audit_df = (
        DumpBlocks(dump_lines).audit().select("ending", "row_count", "ragged_rows")
    )
    assert_same_rows(audit_df, [("end_mark", 3, 0)] * 150)


def test_export_restore_round_trip_preserves_catalog(spark, messy, tmp_path):
    expected = SequentialCatalog({})
    expected.load(messy["load_list"], messy["responses"])
    write_dump(make_catalog(spark, **expected.tables), str(tmp_path / "dump"))
    for path in (tmp_path / "dump").glob("*/part-*"):
        text = path.read_bytes().decode()
        assert not text or (
            text.startswith("COPY public.") and text.endswith("\n\\.\n")
        )

    lines_df = read_dump_files(spark, str(tmp_path / "dump"))
    restored = restoring.restore_dump(Store(spark, str(tmp_path / "store")), lines_df)
    assert_same_catalog(restored, expected.tables)
    assert restored[restoring.QUARANTINE].isEmpty()
    assert restored.last_id(RATINGS) == expected.last_rid


def test_restore_maps_table_names_and_uses_max_of_sequence_and_ids(spark, tmp_path):
    (tmp_path / "old.sql").write_text(
        "COPY public.score (rid, wid, cnt, avg_rating) FROM stdin;\n40\tW1\t\\N\t3.125\n\\.\n"
        "COPY public.book (wid, title, first_publish_date) FROM stdin;\nW1\tAsh\t\\N\n\\.\n"
        "SELECT pg_catalog.setval('public.life_bid_seq', 17, true);\n"
        "SELECT pg_catalog.setval('public.score_rid_seq', 12, true);\n"
    )
    restored = restoring.restore_dump(
        Store(spark, str(tmp_path / "store")),
        read_dump_files(spark, str(tmp_path / "old.sql")),
        table_names={"book": "works", "score": "ratings", "life": "bios"},
    )
    assert (restored.last_id(BIOS), restored.last_id(RATINGS)) == (17, 40)
    admin_view_df = spark.sql("SELECT title, string(avg_rating) FROM admin_view")
    assert_same_rows(admin_view_df, [("Ash", "3.13")])


def test_restore_enforces_constraints_and_quarantines_rejected_lines(
    spark, lines, tmp_path
):
    restored = restoring.restore_dump(Store(spark, str(tmp_path)), lines)
    outcomes_df = restored[restoring.OUTCOMES]
    assert find_orphans(restored).isEmpty()
    counts = dict(
        outcomes_df.filter("outcome = 'restored'")
        .groupBy("table_name")
        .count()
        .collect()
    )
    assert {
        name: df.count() for name, df in restored.tables().items() if name in counts
    } == counts
    rejected_df = outcomes_df.filter("outcome != 'restored'").join(
        lines, ["file_name", "line_no"]
    )
    assert_same_rows(restored[restoring.QUARANTINE], rejected_df)


def test_restore_rejects_store_with_existing_catalog(messy_store, lines):
    with pytest.raises(FileExistsError):
        restoring.restore_dump(messy_store, lines)


def test_merge_assigns_new_ids_preserves_existing_rows_and_is_idempotent(
    messy_store, lines
):
    before = messy_store.latest()
    merged, _ = restoring.merge_dump(messy_store, lines)
    assert all(
        to_multiset(df) <= to_multiset(merged[name])
        for name, df in before.tables().items()
    )
    for table_def in (BIOS, RATINGS):
        new_ids = sorted(
            row[table_def.serial] for row in merged.written(table_def.name).collect()
        )
        assert new_ids == list(
            range(before.last_id(table_def) + 1, merged.last_id(table_def) + 1)
        )
    assert_same_catalog(restoring.merge_dump(messy_store, lines)[0], merged.tables())
