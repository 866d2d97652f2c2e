"""Parsing and validating the edit log, and applying one edit type at a time.

``replay`` applies all edit types together, and ``cascade`` handles only deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import schema
from shelfspark.functions.editions import is_valid_isbn
from shelfspark.functions.json_text import (
    has_json_field,
    is_json_object,
    build_string_schema,
    extract_rating_values,
    read_json,
)
from shelfspark.functions.limits import trim_excess_padding, too_long
from shelfspark.operators.joins import with_match_flag, semi_join
from shelfspark.operators.ordering import NumberedRows, number_rows
from shelfspark.operators.winners import deduplicate_new_rows

# The tables on which each operation is allowed.
OPERATIONS = {
    "insert": ("works", "editions", "ratings"),
    "update": ("editions",),
    "delete": ("works", "authors", "editions"),
}
_PAYLOAD_SCHEMA = build_string_schema(
    "wid", "title", "first_publish_date", "publish_date", "cnt", "avg_rating"
)
EDIT_LOG_COLUMNS = ["edit_id", "op", "table_name", "row_key", "payload"]


def is_edit(op: str, *tables: str) -> Column:
    """Return whether an edit is ``op`` on one of ``tables`` (by default, any that allows it)."""
    return (F.col("op") == op) & F.col("table_name").isin(*(tables or OPERATIONS[op]))


def work_inserts(edits: DataFrame) -> DataFrame:
    """Parse the inserts into works."""
    return parse_edits(edits.filter(is_edit("insert", "works")))


def edition_upserts(edits: DataFrame, works: DataFrame) -> DataFrame:
    """Parse the inserts and updates on editions, and validate them against existing works."""
    upserts = edits.filter(
        is_edit("insert", "editions") | is_edit("update", "editions")
    )
    return _reject_unknown_works(parse_edits(upserts), works)


def rating_inserts(edits: DataFrame, works: DataFrame) -> DataFrame:
    """Parse the inserts into ratings. A wid that is too long is rejected even if the work exists."""
    return _reject_unknown_works(
        parse_edits(edits.filter(is_edit("insert", "ratings"))), works
    )


def parse_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits, parse their values into storage format, and flag validation errors.

    ``invalid`` says why an edit is malformed. ``reason`` repeats that, or else says why its values
    are rejected regardless of table contents. Both are null for a valid edit.
    """
    payload = F.col("payload")
    payload_fields = F.col("members")
    table = F.col("table_name")
    wid = F.when(table == "editions", payload_fields["wid"]).when(
        table != "authors", F.col("row_key")
    )
    text_fields = (schema.TITLE, schema.FIRST_PUBLISH_DATE, schema.PUBLISH_DATE)
    derived_columns = {
        "wid": trim_excess_padding(wid, schema.WID),
        **{
            field.name: trim_excess_padding(payload_fields[field.name], field)
            for field in text_fields
        },
        **extract_rating_values(payload, (), payload_fields, "cnt", "avg_rating"),
        "sets_wid": _sets_column("wid"),
        "sets_date": _sets_column("publish_date"),
        "invalid": _invalid_reason(),
    }
    should_parse = (F.col("op") != "delete") & is_json_object(payload)
    return (
        edits.select(EDIT_LOG_COLUMNS)
        .distinct()
        .withColumn(
            "members", F.when(should_parse, read_json(payload, _PAYLOAD_SCHEMA))
        )
        .withColumns(derived_columns)
        .withColumn(
            "wid", F.when(is_edit("delete", "works"), wid).otherwise(F.col("wid"))
        )
        .withColumn("reason", F.coalesce("invalid", _rejection_reason()))
        .drop("members")
    )


def _sets_column(column: str) -> Column:
    """Return whether an edit sets ``column``. Inserts always do; updates do if it is in the payload."""
    in_payload = F.col("members").isNotNull() & has_json_field(F.col("payload"), column)
    return (F.col("op") == "insert") | in_payload


def _invalid_reason() -> Column:
    return (
        F.when(
            ~(is_edit("insert") | is_edit("update") | is_edit("delete")),
            "unknown_operation",
        )
        .when(F.col("row_key").isNull(), "null_key")
        .when((F.col("op") != "delete") & F.col("members").isNull(), "bad_payload")
    )


def _rejection_reason() -> Column:
    def exceeds_max_length(field: schema.Field) -> Column:
        return too_long(F.col(field.name), field)

    table = F.col("table_name")
    is_work = table == "works"
    is_edition = table == "editions"
    is_rating = table == "ratings"
    has_missing_value = (F.col("sets_wid") & F.col("wid").isNull()) | (
        is_work & F.col("title").isNull()
    )
    exceeds_limits = (
        exceeds_max_length(schema.WID)
        | (
            is_work
            & (
                exceeds_max_length(schema.TITLE)
                | exceeds_max_length(schema.FIRST_PUBLISH_DATE)
            )
        )
        | (is_edition & exceeds_max_length(schema.PUBLISH_DATE))
        | (is_rating & ~F.col("fit"))
    )
    return (
        F.when(F.col("op") == "delete", None)
        .when(is_edition & ~is_valid_isbn(F.col("row_key")), "invalid_isbn")
        .when(has_missing_value, "missing_value")
        .when(exceeds_limits, "value_does_not_fit")
    )


def _reject_unknown_works(parsed_edits: DataFrame, works: DataFrame) -> DataFrame:
    """Flag otherwise valid edits as ``unknown_work`` if they set a wid that is not in ``works``."""
    unknown_work_reason = F.when(F.col("sets_wid") & ~F.col("known"), "unknown_work")
    flagged = with_match_flag(parsed_edits, works, "wid", "known")
    return flagged.withColumn("reason", F.coalesce("reason", unknown_work_reason)).drop(
        "known"
    )


def filter_valid_edits(parsed_edits: DataFrame) -> DataFrame:
    return parsed_edits.filter(F.col("reason").isNull())


def refused(parsed_edits: DataFrame) -> DataFrame:
    """Return the rejected edits to quarantine, with their original log columns and the reason."""
    return parsed_edits.filter(F.col("reason").isNotNull()).select(
        *EDIT_LOG_COLUMNS, "reason"
    )


def inserted_works(parsed_edits: DataFrame, works: DataFrame) -> DataFrame:
    """Return the first valid insert for each work that does not already exist."""
    incoming = filter_valid_edits(parsed_edits).select(*schema.WORKS.columns, "edit_id")
    return deduplicate_new_rows(incoming, works, "wid", "edit_id")


def inserted_ratings(parsed_edits: DataFrame, last_rid: int) -> NumberedRows:
    """Return one rating per valid insert, numbered in edit order, and the last assigned ID."""
    inserts = filter_valid_edits(parsed_edits).select(
        "edit_id", "wid", "cnt", "avg_rating"
    )
    return number_rows(inserts, "edit_id", "rid", last_rid)


def edited_editions(parsed_edits: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the final row for each ISBN added or changed by valid inserts and updates.

    Without deletes an ISBN is created at most once, so its history reduces to three edits: the
    first insert and the last update of each column. An update applies only if the row already
    existed at that point.
    """
    edits = filter_valid_edits(parsed_edits).withColumnRenamed("row_key", "isbn10")
    is_update = F.col("op") == "update"
    row = F.struct("edit_id", "wid", "publish_date")
    histories = edits.groupBy("isbn10").agg(
        F.min(F.when(~is_update, row)).alias("inserted"),
        F.max(F.when(is_update & F.col("sets_wid"), row)).alias("wid"),
        F.max(F.when(is_update & F.col("sets_date"), row)).alias("publish_date"),
    )
    existing = semi_join(editions, edits, "isbn10").withColumn(
        "edit_id", F.lit(None).cast("long")
    )
    base_row = F.coalesce("stored", "inserted")

    def resolve_value(name: str) -> Column:
        update = F.col(name)
        is_after_insert = F.col("stored").isNotNull() | (
            update["edit_id"] > F.col("inserted.edit_id")
        )
        return F.when(update.isNotNull() & is_after_insert, update[name]).otherwise(
            base_row[name]
        )

    value_cols = ("wid", "publish_date")
    is_unchanged = F.struct(*map(resolve_value, value_cols)).eqNullSafe(
        F.col("stored").dropFields("edit_id")
    )
    return (
        histories.join(existing.select("isbn10", row.alias("stored")), "isbn10", "left")
        .filter(base_row.isNotNull() & ~is_unchanged)
        .select("isbn10", *[resolve_value(name).alias(name) for name in value_cols])
    )
