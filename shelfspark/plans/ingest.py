"""Validate a load and compute its rejects and the rows to insert into each table.

The result is equivalent to inserting the listed works one at a time. Ordering is stored in columns
(``list_pos``, then the position within a document), so no sequential processing is needed.
Validation runs before deduplication, so a quarantined work never displaces a valid one.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import schema
from shelfspark.functions.editions import clean_isbn
from shelfspark.functions.limits import trim_excess_padding, too_long
from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.operators.ordering import NumberedRows, number_rows
from shelfspark.operators.pairs import tile_by_key
from shelfspark.operators.winners import first_by, deduplicate_new_rows
from shelfspark.plans.documents import Documents, encyclopedia_bios, isbn_candidates
from shelfspark.schema import Table


class RatingMode(StrEnum):
    """How a load handles an incoming rating for a work that already has one."""

    APPEND = "append"
    KEEP_FIRST = "keep_first"


def deduplicate_load_list(load_list: DataFrame) -> DataFrame:
    """Return (listed_wid, list_pos) for the first occurrence of each non-null work id."""
    listed_works = load_list.filter(F.col("wid").isNotNull())
    return listed_works.groupBy(F.col("wid").alias("listed_wid")).agg(
        F.min("list_pos").alias("list_pos")
    )


def validate_works(listed_works: DataFrame, documents: Documents) -> DataFrame:
    """Add the document columns and a validation ``outcome`` to each listed work.

    The outcome is ``no_document``, the first failed check (``bad_work``, ``bad_author``,
    ``bad_rating``, ``bad_edition``) or ``accepted``. A check fails if a row would violate its
    table's constraints.
    """
    works = documents.by(
        "listed_wid", "works", "wid", "title", "first_publish_date", "aids"
    )
    works = works.join(listed_works, "listed_wid", "left_semi")
    credits = works.select("listed_wid", F.explode("aids").alias("aid"))
    author_violations = (
        skew_join(credits, _find_invalid_authors(documents), "aid", "left_semi")
        .select("listed_wid", F.lit(True).alias("unfit_author"))
        .distinct()
    )
    joined = listed_works.join(works, "listed_wid", "left").join(
        author_violations, "listed_wid", "left"
    )
    is_invalid_work = (
        F.col("title").isNull()
        | too_long(F.col("wid"), schema.WID)
        | too_long(F.col("title"), schema.TITLE)
        | too_long(F.col("first_publish_date"), schema.FIRST_PUBLISH_DATE)
    )
    outcome = (
        F.when(F.col("wid").isNull(), "no_document")
        .when(is_invalid_work, "bad_work")
        .when(F.col("unfit_author") | F.exists("aids", F.isnull), "bad_author")
        .when(F.col("unfit_rating"), "bad_rating")
        .when(F.col("unfit_edition"), "bad_edition")
        .otherwise("accepted")
    )
    return skew_join(
        joined, _find_works_with_invalid_children(documents), "wid", "left"
    ).select(
        "listed_wid",
        "list_pos",
        "wid",
        outcome.alias("outcome"),
        "title",
        "first_publish_date",
        "aids",
    )


def _find_invalid_authors(documents: Documents) -> DataFrame:
    name = F.col("name")
    is_invalid = (
        name.isNull() | too_long(name, schema.NAME) | too_long(F.col("aid"), schema.AID)
    )
    return documents.by("aid", "authors", "name").filter(is_invalid)


def _find_works_with_invalid_children(documents: Documents) -> DataFrame:
    """Return (wid, unfit_rating, unfit_edition) for works with an invalid rating or edition."""
    has_invalid_entry = F.exists(
        "entries",
        lambda entry: (
            too_long(entry["publish_date"], schema.PUBLISH_DATE)
            | too_long(entry["physical_format"], schema.PHYSICAL_TYPE)
        )
        & F.exists(entry["isbn_10"], lambda raw_isbn: clean_isbn(raw_isbn).isNotNull()),
    )
    violations = [
        documents.by("wid", "ratings", (~F.col("fit")).alias("unfit_rating")).filter(
            "unfit_rating"
        ),
        documents.by(
            "wid", "editions", has_invalid_entry.alias("unfit_edition")
        ).filter("unfit_edition"),
    ]
    flag_aggs = [F.max(name).alias(name) for name in ("unfit_rating", "unfit_edition")]
    return union_all(violations).groupBy("wid").agg(*flag_aggs)


def filter_accepted_works(validated_works: DataFrame) -> DataFrame:
    return validated_works.filter(F.col("outcome") == "accepted")


def load_report(validated_works: DataFrame) -> DataFrame:
    return validated_works.select("listed_wid", "list_pos", "wid", "outcome")


def _truncate_to_schema(df: DataFrame, table: Table) -> DataFrame:
    input_columns = set(df.columns)
    fields = [field for field in table.fields if field.name in input_columns]
    return df.withColumns(
        {field.name: trim_excess_padding(F.col(field.name), field) for field in fields}
    )


def get_new_works(accepted: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the works to insert, keyed by the id in their document rather than the listed id."""
    candidates = _truncate_to_schema(
        accepted.select(*schema.WORKS.columns, "list_pos"), schema.WORKS
    )
    return deduplicate_new_rows(candidates, existing, "wid", "list_pos")


def get_author_credits(accepted: DataFrame, documents: Documents) -> DataFrame:
    """Return (list_pos, wid, credit_pos, aid, name) for each credit whose author has a document."""
    credits = accepted.select(
        "list_pos", "wid", F.posexplode("aids").alias("credit_pos", "aid")
    )
    return skew_join(credits, documents.by("aid", "authors", "name"), "aid")


def get_new_authors(credits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the credited authors who are not stored yet."""
    candidates = _truncate_to_schema(credits.drop("wid"), schema.AUTHORS)
    return deduplicate_new_rows(candidates, existing, "aid", ["list_pos", "credit_pos"])


def get_new_links(credits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the work-author links that are not stored yet."""
    candidates = _truncate_to_schema(credits.select("wid", "aid"), schema.WORK_AUTHORS)
    return deduplicate_new_rows(candidates, existing, schema.WORK_AUTHORS.key)


def bio_offers(credits: DataFrame, documents: Documents) -> DataFrame:
    """Return (aid, source, b_text) for up to two non-empty biographies per credited author."""
    authors = semi_join(documents.by("aid", "authors", "name", "bio"), credits, "aid")
    record_texts = authors.filter(F.col("bio") != "").select(
        "aid", F.col("bio").alias("b_text")
    )
    encyclopedia_texts = encyclopedia_bios(authors, documents).select("aid", "b_text")
    return record_texts.withColumn("source", F.lit(schema.RECORD_SOURCE)).unionByName(
        encyclopedia_texts.withColumn("source", F.lit(schema.ENCYCLOPEDIA_SOURCE))
    )


def get_new_bios(
    credits: DataFrame, bio_texts: DataFrame, existing: DataFrame, last_bid: int
) -> NumberedRows:
    """Return the biographies to insert and the last id assigned.

    Every credit consumes an id for each of its author's biographies before deduplication, so ids
    have gaps. The text is joined last to keep it out of the sort and copy it only for retained rows.
    """
    candidates = skew_join(credits, bio_texts, "aid").select(
        "aid",
        "source",
        "list_pos",
        "credit_pos",
        (F.col("source") == schema.ENCYCLOPEDIA_SOURCE).alias("comes_second"),
    )
    order_by = ["list_pos", "credit_pos", "comes_second"]
    numbered, new_last_bid = number_rows(candidates, order_by, "bid", last_bid)
    ids = numbered.select("aid", "source", "bid", F.col("aid").alias("requested"))
    deduplicated = deduplicate_new_rows(
        _truncate_to_schema(ids, schema.BIOS), existing, schema.BIOS.unique, "bid"
    )
    new_bios = deduplicated.join(
        bio_texts.withColumnRenamed("aid", "requested"), ["requested", "source"]
    )
    return NumberedRows(new_bios, new_last_bid)


def get_new_ratings(
    accepted: DataFrame,
    documents: Documents,
    existing: DataFrame,
    last_rid: int,
    mode: RatingMode,
) -> NumberedRows:
    """Return the ratings to insert, numbered in load list order, and the last id assigned."""
    summaries = documents.by("wid", "ratings", "cnt", "avg_rating")
    candidates = skew_join(
        accepted.select("listed_wid", "wid", "list_pos"), summaries, "wid"
    )
    candidates = _truncate_to_schema(candidates, schema.RATINGS)
    if RatingMode(mode) is RatingMode.KEEP_FIRST:
        candidates = deduplicate_new_rows(
            candidates, existing.select("wid").distinct(), "wid", "list_pos"
        )
    return number_rows(candidates, "list_pos", "rid", last_rid)


def isbn_offers(accepted: DataFrame, documents: Documents) -> DataFrame:
    """Return one row per well-formed ISBN of an accepted work, with its entry's date and format.

    Listed ids that resolve to the same work have the same ISBNs, so only the first is exploded.
    """
    unique_works = first_by(accepted.select("wid", "list_pos"), "wid", "list_pos")
    candidates = isbn_candidates(
        unique_works.join(documents.by("wid", "editions", "entries"), "wid")
    )
    valid_candidates = candidates.filter(F.col("isbn10").isNotNull()).select(
        *schema.EDITIONS.columns,
        "kind",
        trim_excess_padding(F.col("physical_format"), schema.PHYSICAL_TYPE).alias(
            "format"
        ),
        "list_pos",
        "entry_pos",
    )
    return _truncate_to_schema(valid_candidates, schema.EDITIONS)


def get_new_editions(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the editions to insert, assigning each new ISBN to the first work that lists it."""
    return deduplicate_new_rows(
        candidates.drop("kind", "format"), existing, "isbn10", ["list_pos", "entry_pos"]
    )


def get_new_formats(candidates: DataFrame, kind: str, existing: DataFrame) -> DataFrame:
    """Return the (isbn10, format) rows to insert for one edition kind.

    Candidates dropped during edition deduplication can still supply a format.
    """
    candidates = candidates.filter(F.col("kind") == kind).select(
        "isbn10", "format", "list_pos", "entry_pos"
    )
    return deduplicate_new_rows(
        candidates, existing, "isbn10", ["list_pos", "entry_pos"]
    ).select("isbn10", "format")


def build_rejects(validated_works: DataFrame, documents: Documents) -> DataFrame:
    """Return (listed_wid, stage, item, reason) for every item excluded from the load."""
    outcome = F.col("outcome")
    accepted = filter_accepted_works(validated_works)

    def build_requests(
        works: DataFrame, stage: str, feed: str, key_column: str
    ) -> DataFrame:
        return works.select(
            "listed_wid",
            F.lit(stage).alias("stage"),
            F.lit(feed).alias("feed"),
            F.col(key_column).alias("request_key"),
        )

    credits = accepted.withColumn("aid", F.explode(F.array_distinct("aids")))
    required_requests = [
        build_requests(
            validated_works.filter(outcome == "no_document"),
            "work",
            "works",
            "listed_wid",
        ),
        build_requests(credits, "author", "authors", "aid"),
        build_requests(accepted, "rating", "ratings", "wid"),
        build_requests(accepted, "edition", "editions", "wid"),
    ]
    missing = documents.misses(union_all(required_requests)).withColumn(
        "item", F.when(F.col("stage") != "work", F.col("request_key"))
    )
    quarantined = validated_works.filter(outcome.startswith("bad_")).select(
        "listed_wid",
        F.substring_index(outcome, "_", -1).alias("stage"),
        F.lit("quarantined").alias("reason"),
    )
    rejects = union_all(
        [missing, quarantined, _find_malformed_isbns(accepted, documents)]
    )
    return rejects.select("listed_wid", "stage", "item", "reason")


def _find_malformed_isbns(accepted: DataFrame, documents: Documents) -> DataFrame:
    """Return each work's malformed ISBNs, repeated for every listed id that resolves to the work."""
    candidates = isbn_candidates(documents.by("wid", "editions", "entries"))
    malformed = candidates.filter("isbn10 is null")[
        "wid", "entry_pos", "isbn_pos", "raw_isbn"
    ]
    tiles = tile_by_key("wid", malformed, accepted.select("wid", "listed_wid"))
    return tiles.withColumn("item", F.explode("few.raw_isbn")).select(
        F.explode("many.listed_wid").alias("listed_wid"),
        F.lit("isbn").alias("stage"),
        "item",
        F.lit("invalid_isbn").alias("reason"),
    )
