"""End-to-end CLI tests, from the initial load to restoring a backup."""

import pytest

from shelfspark import Store
from shelfspark.cli import main, discover_jobs
from shelfspark.queries.reports import prolific_authors
from tests.helpers import assert_same_catalog, assert_same_rows


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_jobs())


def test_run_accepts_parameters_and_saves_output(spark, tiny_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    main(
        ["run", "prolific_authors", tiny_dir, "--set", "min_works=4", "--save", out_dir]
    )
    assert_same_rows(
        spark.read.parquet(out_dir), prolific_authors(spark, tiny_dir, min_works=4)
    )
    with pytest.raises(SystemExit, match="no optional parameter colour"):
        main(["run", "prolific_authors", tiny_dir, "--set", "colour=red"])


def test_load_edit_export_restore_and_query(spark, tiny_dir, tmp_path, capsys):
    store_dir, dump_path, restored_dir = (
        str(tmp_path / name) for name in ("store", "dump", "copy")
    )
    main(
        [
            "load",
            store_dir,
            f"{tiny_dir}/load_list.parquet",
            f"{tiny_dir}/responses.parquet",
        ]
    )
    rating_count = Store(spark, store_dir).latest().ratings.count()
    main(
        [
            "retry",
            store_dir,
            f"{tiny_dir}/load_list.parquet",
            f"{tiny_dir}/responses.parquet",
        ]
    )
    assert Store(spark, store_dir).latest().ratings.count() == rating_count
    main(["edit", store_dir, f"{tiny_dir}/catalog_edits.parquet"])
    main(["compact", store_dir])
    main(["export", store_dir, dump_path])
    main(["restore", restored_dir, dump_path])
    main(["merge", restored_dir, dump_path])
    original = Store(spark, store_dir).latest()
    assert_same_catalog(Store(spark, restored_dir).latest(), original.tables())

    main(
        [
            "sql",
            restored_dir,
            "SELECT concat('n=', count(*)) FROM book",
            "--table",
            "book=works",
        ]
    )
    assert f"n={original.works.count()}" in capsys.readouterr().out
    wid, aid = original.work_authors.first()
    main(
        [
            "sql",
            restored_dir,
            "SELECT concat('of ', aid) FROM db_workauthors",
            "--aid",
            aid,
        ]
    )
    assert f"of {aid}" in capsys.readouterr().out
    main(["lookup", restored_dir, "works", f"wid={wid}"])
    assert wid in capsys.readouterr().out


def test_restore_reports_skipped_blocks(spark, tmp_path, capsys):
    # Synthetic dump with an unterminated COPY block for an unknown table.
    (tmp_path / "old.sql").write_text(
        "COPY public.work (wid, title) FROM stdin;\nW1\tAsh\n"
    )
    main(["restore", str(tmp_path / "store"), str(tmp_path / "old.sql")])
    assert "unknown_table|end_of_file" in capsys.readouterr().out
