"""Test the standard reports on a small catalog with non-default parameters."""

from decimal import Decimal

import pytest

from shelfspark import DataFolder
from shelfspark.plans import reports, summaries
from shelfspark.plans.integrity import InvalidIsbnError
from shelfspark.queries.integrity import validate_isbn10
from shelfspark.queries.reports import DEFAULTS, report_suite
from shelfspark.workflows import reporting
from shelfspark.workflows.reporting import partition_by_isbn_validity
from tests.helpers import assert_same_rows, make_catalog, table, write_data_folder


@pytest.fixture(scope="module")
def catalog(spark):
    links = ["W1 A1", "W1 A2", "W1 A3", "W2 A1", "W2 A2", "W3 A3", "W4 A1", "lost A1"]
    return make_catalog(
        spark,
        authors=[
            ("A1", "Ada Vale"),
            ("A2", "Bo Reed"),
            ("A3", "Bo Reed"),
            ("A4", "Éa Moss"),
        ],
        works=[
            ("W1", "Ash", "2004"),
            ("W2", "Élan", "May 1950"),
            ("W3", "NEW DAWN", "2000"),
            ("W4", "Nab", None),
            ("W5", "Alone", "1999"),
        ],
        work_authors=[tuple(link.split()) for link in links],
        ratings=[
            (1, "W1", 2, Decimal("2.50")),
            (2, "W2", 0, None),
            (3, "W4", 8, Decimal("3.63")),
        ],
        editions=[
            (f"000000000{n}", wid, None)
            for n, wid in enumerate(["W1", "W1", "W2", "W3"])
        ],
        physical_editions=[("0000000000", "paperback"), ("0000000002", "Paperback")],
    )


def collect_sorted_column(df) -> list:
    return sorted(row[0] for row in df.collect())


def test_dates_compare_as_strings_and_formats_are_case_sensitive(catalog):
    assert collect_sorted_column(
        reports.works_published_after(catalog, "2000-01-01")
    ) == ["Ash", "Élan"]
    assert collect_sorted_column(reports.works_with_format(catalog, "Paperback")) == [
        "Élan"
    ]


def test_prolific_authors_groups_by_id_and_ignores_orphan_links(catalog):
    expected = [("Ada Vale", 3), ("Bo Reed", 2), ("Bo Reed", 2), ("Éa Moss", 0)]
    assert_same_rows(reports.prolific_authors(catalog, 0), expected)
    assert_same_rows(reports.prolific_authors(catalog, 3), expected[:1])


def test_set_operation_reports(catalog):
    assert collect_sorted_column(reports.shared_authors(catalog, "W2", "W1")) == [
        "A1",
        "A2",
    ]
    assert collect_sorted_column(reports.either_authors(catalog, "W2", "W3")) == [
        "A1",
        "A2",
        "A3",
    ]
    assert collect_sorted_column(
        reports.get_credits_for_works(catalog, "W2", "W4")
    ) == ["A1", "A1", "A2"]
    assert collect_sorted_column(
        reports.get_credits_for_works(catalog, "W4", "W4")
    ) == ["A1"]
    assert collect_sorted_column(reports.other_works(catalog, "A3", "W4")) == [
        "W1",
        "W3",
    ]


@pytest.mark.parametrize(
    ("name", "titles"),
    [
        ("Bo Reed", ["Ash"]),
        ("Ada Vale", ["Ash", "Nab", "Élan"]),
        ("Éa Moss", []),
        ("nobody", ["Ash", "NEW DAWN", "Nab", "Élan"]),
    ],
)
def test_division_requires_all_authors_with_matching_name(catalog, name, titles):
    assert collect_sorted_column(reports.divide_by_author_name(catalog, name)) == titles


@pytest.mark.parametrize(
    ("collation", "last"), [("UTF8_BINARY", "Élan"), ("UNICODE", "NEW DAWN")]
)
def test_title_order_follows_collation(catalog, collation, last):
    rows = sorted(reports.work_editions_by_title(catalog, collation).collect())
    assert [row.position for row in rows] == [1, 2, 3, 4] and rows[-1].title == last


def test_parses_supported_date_formats(spark):
    cases = {
        " 1987 ": (1987, None, None, True),
        "1987-3": (1987, 3, None, True),
        "1987 03": (1987, 3, None, True),
        "2000-02-29": (2000, 2, 29, True),
        "MARCH 1987": (1987, 3, None, True),
        "Mar 05, 1987": (1987, 3, 5, True),
        "1987 dec 31": (1987, 12, 31, True),
        "February 30, 1987": (1987, None, None, False),
        "Sept 1987": (1987, None, None, False),
        "1987-00": (1987, None, None, False),
        "0000": (0, None, None, False),
        "19870305": (None, None, None, False),
    }
    editions_df = table(spark, "editions", [(text, "W1", text) for text in cases])
    expected = [(text, *date) for text, date in cases.items()]
    assert_same_rows(summaries.parse_publish_dates(editions_df), expected)


def test_suite_saves_each_report_in_separate_folder(spark, messy_dir, tmp_path):
    counts = dict(report_suite(spark, messy_dir, out_dir=str(tmp_path)).collect())
    assert len(counts) == 19 and {path.name for path in tmp_path.iterdir()} == set(
        counts
    )
    assert collect_sorted_column(
        spark.sql("SELECT DISTINCT aid FROM db_workauthors")
    ) == ["BK1A"]


def test_suite_shuffles_editions_once_for_all_isbn_joins(
    spark, tmp_path, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = {
        "works": [("W1", "Ash", None)],
        "editions": [(isbn, "W1", None) for isbn in ("1", "1", "2", "3", "4", None)],
        "digital_editions": [
            ("1", "pdf"),
            ("1", None),
            ("2", None),
            ("5", "pdf"),
            (None, "cd"),
        ],
        "physical_editions": [
            (isbn, "paperback") for isbn in ("1", "1", "3", "5", None)
        ],
    }
    data = DataFolder(spark, write_data_folder(tmp_path, tables))
    original_save, report_dfs = reporting.save, {}

    def spy_save(df, folder):
        report_dfs[folder.rpartition("/")[2]] = df
        return original_save(df, folder)

    monkeypatch.setattr(reporting, "save", spy_save)
    saved = reporting.save_reports(data, DEFAULTS, str(tmp_path / "reports"))
    expected = reporting.build_standard_reports(data, DEFAULTS)
    for name in [name for name in expected if name.startswith("edition_")]:
        report_dfs[name].explain()
        plan = capsys.readouterr().out
        assert "Join" in plan and "Exchange" not in plan, name
        assert_same_rows(saved[name], list(map(tuple, expected[name].collect())))
    assert collect_sorted_column(saved["works_with_format"]) == ["Ash"]
    assert not spark.catalog.listTables(pattern="shelfspark_*")


def test_bucket_count_scales_with_size_without_counting_file_backed_tables(
    spark, tmp_path, monkeypatch
):
    tables = {"editions": [(str(i), "W1", None) for i in range(40)]}
    data = DataFolder(spark, write_data_folder(tmp_path, tables, files=2))
    total_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("*editions.parquet/*")
    )
    bucket_counts = []
    expected_buckets = spark.sparkContext.defaultParallelism + 40
    monkeypatch.setattr(
        reporting, "bucketed", lambda df, key, buckets: bucket_counts.append(buckets)
    )
    monkeypatch.setattr(reporting, "_BUCKET_ROWS", 40 / (expected_buckets - 0.5))
    reporting.bucket_by_isbn(make_catalog(spark, **tables))

    monkeypatch.setattr(
        reporting, "_BUCKET_BYTES", total_bytes / (expected_buckets - 0.5)
    )
    monkeypatch.setattr(type(data.editions), "count", lambda df: pytest.fail("counted"))
    reporting.bucket_by_isbn(data)
    assert bucket_counts == 6 * [expected_buckets]


def test_suite_materializes_filtered_links_and_authors_once(
    spark, tmp_path, monkeypatch
):
    links = [
        ("BK1W", "A1"),
        ("BK1W", "A1"),
        ("BK1W", None),
        ("BK2W", None),
        ("BK2W", "A2"),
    ]
    tables = {
        "authors": [("A1", DEFAULTS.author_name), ("A2", None), (None, "")],
        "works": [("BK1W", "Ash", None), ("BK2W", "Elm", None), ("BK3W", "Oak", None)],
        "work_authors": [*links, ("BK3W", "A1"), ("BK3W", "BK1A"), (None, "A1")],
    }
    data = DataFolder(spark, write_data_folder(tmp_path, tables))
    original_save, input_files = reporting.save, {}

    def spy_save(df, folder):
        input_files[folder.rpartition("/")[2]] = set(df.inputFiles())
        return original_save(df, folder)

    monkeypatch.setattr(reporting, "save", spy_save)
    saved = reporting.save_reports(data, DEFAULTS, str(tmp_path / "reports"))
    expected = {
        "shared_authors": [None],
        "either_authors": ["A1", "A2", None],
        "either_authors_bag": [aid for _, aid in links],
    }
    for name, aids in expected.items():
        assert input_files[name].isdisjoint(data.work_authors.inputFiles()), name
        assert_same_rows(saved[name], [(aid,) for aid in aids], name)
    assert input_files["divide_by_author_name"].isdisjoint(data.authors.inputFiles())
    assert_same_rows(saved["divide_by_author_name"], [("Ash",), ("Oak",)])
    assert_same_rows(saved["other_works"], [("BK3W",)])


def test_strict_isbn_validation_writes_all_or_nothing(
    spark, catalog, messy_dir, tmp_path
):
    with pytest.raises(InvalidIsbnError):
        validate_isbn10(
            spark, messy_dir, strict=True, out_dir=str(tmp_path / "refused")
        )
    assert not (tmp_path / "refused").exists()
    assert (
        partition_by_isbn_validity(
            catalog.editions, str(tmp_path / "passed"), strict=True
        ).count()
        == 4
    )

    validate_isbn10(spark, messy_dir, out_dir=str(tmp_path / "split"))
    assert {path.name for path in tmp_path.glob("split/valid=*")} == {
        "valid=false",
        "valid=true",
    }
