"""Edge case tests for column expressions. The malformed JSON and ISBNs are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark import schema
from shelfspark.functions.dates import truncate_to_utc_hour, year_of
from shelfspark.functions.dump_text import decode_row, parse_copy_header, is_marker
from shelfspark.functions.editions import isbn_check_digit, clean_isbn, format_kind
from shelfspark.functions.json_text import is_json_object
from shelfspark.functions.limits import misfit, stored_value
from shelfspark.functions.text import key_id, plain, strip
from tests.helpers import make_df


def assert_column_function_results(spark, column_fn, cases: dict) -> None:
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == cases


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid = [
        "{}",
        '{"a":1}',
        ' \r\n{"a":null}\t',
        '{"a":1,"a":2}',
        '{"_seal":[1]}',
        '{"é":"𝒵"}',
    ]
    invalid = [
        *[
            None,
            "",
            "null",
            "[]",
            '[{"a":1}]',
            '"{}"',
            "<html>",
            '{"a":1',
            '{"a":"b',
            "{'a':1}",
        ],
        *[
            '{"a":1} x',
            '{"a":1}{"b":2}',
            '{"a":1},{"b":2}',
            '{"a":1}]',
            '{"a":1},',
            '{"a":1,}',
        ],
        *[
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"x\ty"}',
            '{"a":"\\q"}',
            '{"a":1}/**/',
            '\ufeff{"a":1}',
        ],
        '{"a":1},{"_seal":"0"}]',
    ]
    assert_column_function_results(
        spark,
        is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    non_empty_cases = {"{}": False, "{ \n}": False, '{"":0}': True}
    assert_column_function_results(
        spark, lambda text: is_json_object(text, allow_empty=False), non_empty_cases
    )


def test_clean_isbn_only_normalizes_trailing_x(spark):
    malformed = [
        "",
        None,
        "123456789",
        "1-23456789",
        "123456789X\n",
        "x234567890",
        "１２３４５６７８９０",
    ]
    cases = {"123456789x": "123456789X", "0000000001": "0000000001"}
    assert_column_function_results(spark, clean_isbn, cases | dict.fromkeys(malformed))


def test_isbn_check_digit(spark):
    cases = {"123456789": "X", "000000001": "9", "111111111": "1", "999999999": "9"}
    assert_column_function_results(
        spark, lambda digits: isbn_check_digit(digits.cast("int")), cases
    )


def test_format_kind_classifies_by_keyword(spark):
    digital = dict.fromkeys(
        ["AUDIOBOOK", "audio cassette", "eBook", "Electronic text"], "digital"
    )
    physical = dict.fromkeys(["E-book", "mp3 cd", "Paperback", " "], "physical")
    assert_column_function_results(
        spark, format_kind, digital | physical | {"": None, None: None}
    )


def test_text_helpers(spark):
    assert_column_function_results(
        spark, key_id, {"/works/W1": "W1", "W1": "W1", "/works/": "", None: None}
    )
    assert_column_function_results(
        spark, plain, {"  The   ÉLAN ": "the élan", "a\t b": "a\t b", "  ": ""}
    )
    assert_column_function_results(
        spark, strip, {"\x1c\x85  a b\n\u3000": "a b", "\u200ba": "\u200ba", " \n": ""}
    )


def test_year_is_the_first_run_of_exactly_four_digits(spark):
    assert_column_function_results(
        spark,
        year_of,
        {"c1987": 1987, "12345 1999 2001": 1999, "19870305": None, "0042": 42},
    )


def test_hour_truncation_uses_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamps_df = make_df(
        spark, "at timestamp", [(datetime(1969, 12, 31, 23, 50, tzinfo=UTC),)]
    )
    assert (
        timestamps_df.select(F.unix_seconds(truncate_to_utc_hour(F.col("at")))).first()[
            0
        ]
        == -3600
    )


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            schema.ISBN10,
            {"𝒵" * 10: None, "a" * 10 + "  ": None, "a" * 10 + "\t": "too_long"},
        ),
        (
            schema.VOTES,
            {"-2147483648": None, "2147483648": "out_of_range", "1.0": "not_a_number"},
        ),
        (
            schema.RID,
            {"+" + "0" * 50 + "7": None, "9" * 50: "out_of_range", "": "not_a_number"},
        ),
        (
            schema.AVERAGE,
            {"9.994": None, "-9.995": "out_of_range", "1e0": "not_a_number"},
        ),
        (schema.BIO_TEXT, {"a" * 100_000: None, None: None}),
    ],
)
def test_reports_column_constraint_violations(spark, field, cases):
    assert_column_function_results(spark, lambda text: misfit(text, field), cases)


def test_decimals_round_half_up_without_floating_point_error(spark):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "1.004" + "9" * 50: "1.00"}
    expected = {text: Decimal(value) for text, value in cases.items()}
    assert_column_function_results(
        spark, lambda text: stored_value(text, schema.AVERAGE), expected
    )


def test_dump_fields_decode_from_left_to_right(spark):
    cases = {
        "": [""],
        "a\t\t": ["a", "", ""],
        "\\N\t\\\\N\tx\\N": [None, "\\N", "xN"],
        "\\\\n\t\\\\\\n": ["\\n", "\\\n"],
        "\\b\\f\\n\\r\\t\\v\\q\\$": ["\b\f\n\r\t\vq$"],
        "a\\\tb\\": ["a\\", "b\\"],
    }
    assert_column_function_results(spark, decode_row, cases)


def test_copy_markers_require_full_line_match(spark):
    header = "COPY public.works (wid, title) FROM stdin;"
    non_markers = [
        f"-- {header}",
        f"{header} ",
        header.replace(", ", ",\t"),
        "\\. ",
        "\\\\.",
    ]
    cases = {header: "works", "\\.": ""} | dict.fromkeys(non_markers)
    assert_column_function_results(
        spark, lambda line: F.when(is_marker(line), parse_copy_header(line)[0]), cases
    )
