"""Tests for document selection and parsing. All responses are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from shelfspark import DataFolder
from shelfspark.plans.documents import FEEDS, Documents, read_documents
from shelfspark.queries.feeds import read_work_documents
from tests.helpers import assert_same_rows, table
from tests.one_at_a_time import parse_json_object

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def parsed(spark, feed: str, bodies, *columns: str) -> dict:
    """Map each response body to the selected columns of its parsed document."""
    rows = [
        (fetch_seq, feed, body, NOON, 200, body)
        for fetch_seq, body in enumerate(bodies)
    ]
    documents_df = read_documents(table(spark, "responses", rows), feed)
    return {
        key: tuple(values)
        for key, *values in documents_df.select("request_key", *columns).collect()
    }


def test_selects_first_valid_response_after_failures(spark):
    attempts = [
        (500, '{"title": "failed"}'),
        (200, "{}"),
        (200, '{"title": "cut'),
        (None, None),
    ]
    attempts += [(200, '{"title": "first"}'), (200, '{"title": "second"}')]
    rows = [
        (fetch_seq, "works", "W1", NOON, *attempt)
        for fetch_seq, attempt in enumerate(attempts)
    ]
    documents_df = read_documents(table(spark, "responses", rows[::-1] + rows), "works")
    assert_same_rows(documents_df, [("W1", 4, NOON, "", "first", None, [])])


def test_distinguishes_missing_null_and_out_of_range_rating_values(spark):
    summaries = {
        "{}": (0, None, True),
        '{"count": null, "average": null}': (None, None, True),
        '{"count": 8, "average": 1.005}': (8, Decimal("1.01"), True),
        '{"average": 1.00499999999999999999999999999999999999999999}': (
            0,
            Decimal("1.00"),
            True,
        ),
        '{"average": 1e-99999999}': (0, Decimal("0.00"), True),
        '{"average": 1e99999999}': (0, None, False),
        '{"average": 9.995}': (0, None, False),
        '{"count": 2147483648}': (None, None, False),
        "null": (0, None, False),
    }
    cases = {f'{{"summary": {summary}}}': row for summary, row in summaries.items()}
    assert parsed(spark, "ratings", cases, "cnt", "avg_rating", "fit") == cases


def test_parses_bio_from_string_or_object_with_string_value(spark):
    bios = {'" a "': " a ", '{"value": "b"}': "b", '"{\\"value\\": 1}"': '{"value": 1}'}
    bios |= dict.fromkeys(["5", "true", '["a"]', '{"value": 5}', "{}", "null"])
    cases = {
        f'{{"bio": {bio}, "name": "N"}}': ("N", text) for bio, text in bios.items()
    }
    assert parsed(spark, "authors", cases, "name", "bio") == cases


def test_extract_uses_first_page_in_document_order(spark):
    pages = {
        '{"9": {"extract": " nine\\n"}, "1": {"extract": "one"}}': "nine",
        "{}": None,
    }
    pages['{"9": null, "1": {"extract": "one"}}'] = None
    cases = {
        f'{{"query": {{"pages": {page}}}}}': (text,) for page, text in pages.items()
    }
    assert parsed(spark, "extracts", cases, "extract") == cases


def test_parsing_tolerates_type_mismatches_and_duplicate_fields(spark):
    top_level_fields = [
        "key",
        "title",
        "authors",
        "name",
        "bio",
        "summary",
        "entries",
        "query",
    ]
    nested_fields = [
        "author",
        "value",
        "count",
        "average",
        "isbn_10",
        "search",
        "pages",
    ]
    mistyped_values = [5, "text", True, [1, [2], None], 1e300, {"x": {}}]
    mistyped_values += [
        dict.fromkeys(nested_fields, value) for value in mistyped_values
    ]
    mistyped_values += [[value] for value in mistyped_values]
    bodies = [
        json.dumps(dict.fromkeys(top_level_fields, value)) for value in mistyped_values
    ]
    duplicates = ", ".join(
        f'"{name}": {value}'
        for name in nested_fields
        for value in ("1", '{"a": 1, "a": 2}')
    )
    bodies.append(
        "{"
        + ", ".join(f'"{name}": {{{duplicates}}}' for name in top_level_fields * 2)
        + "}"
    )
    requests = [(feed, body) for feed in FEEDS for body in bodies]
    rows = [
        (fetch_seq, feed, body, NOON, 200, body)
        for fetch_seq, (feed, body) in enumerate(requests)
    ]
    documents = Documents(table(spark, "responses", rows))
    assert [len(documents[feed].collect()) for feed in FEEDS] == [len(bodies)] * len(
        FEEDS
    )


def test_reading_all_feeds_matches_per_feed_reads(spark, messy_dir):
    responses_df = DataFolder(spark, messy_dir)["responses"]
    documents = Documents(responses_df)
    for feed in FEEDS:
        assert_same_rows(documents[feed], read_documents(responses_df, feed), feed)


def test_jsonl_and_parquet_produce_same_documents(spark, messy_dir, tmp_path):
    DataFolder(spark, messy_dir)["responses"].write.json(
        str(tmp_path / "responses.jsonl")
    )
    assert_same_rows(
        read_work_documents(spark, str(tmp_path)), read_work_documents(spark, messy_dir)
    )


def test_malformed_response_envelope_raises_on_read(spark, tmp_path):
    (tmp_path / "responses.jsonl").write_text('{"fetch_seq": "not a number"}\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        DataFolder(spark, str(tmp_path))["responses"].collect()


def test_invalid_responses_are_quarantined(spark, messy, messy_dir, tmp_path):
    read_work_documents(spark, messy_dir, out_dir=str(tmp_path / "aside"))
    expected = [
        (fetch_seq, "bad_body" if status == 200 else "failed")
        for fetch_seq, feed, _, _, status, body in messy["responses"]
        if feed == "works" and not (status == 200 and parse_json_object(body))
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "aside"))
    assert_same_rows(quarantined_df.select("fetch_seq", "reason"), expected)


@pytest.mark.parametrize(
    "unused", ["[" * 1100 + "]" * 1100, "[" * 10**5 + "]" * 10**5, "7" * 1200], ids=len
)
def test_parses_valid_bodies_with_deep_nesting_or_long_numbers(spark, unused):
    cases = {
        f'{{"unused": {unused}, "name": "N", "bio": {{"value": "1984 on"}}}}': (
            "N",
            "1984 on",
        ),
        f'{{"bio": {unused}, "name": "N"}}': ("N", None),
    }
    assert list(map(parsed(spark, "authors", cases, "name", "bio").get, cases)) == [
        *cases.values()
    ]
    rating = f'{{"unused": {unused}, "summary": {{"also": {unused}, "count": 2, "average": 4.5}}}}'
    actual = parsed(spark, "ratings", [rating], "cnt", "avg_rating", "fit")
    assert list(actual.values()) == [(2, Decimal("4.50"), True)]
