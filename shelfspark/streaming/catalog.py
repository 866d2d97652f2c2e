"""Streaming jobs that apply load list entries, edition lists and delete requests to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.limits import trim_excess_padding, too_long
from shelfspark.operators.joins import semi_join, skew_join, union_all
from shelfspark.operators.winners import first_by, deduplicate_new_rows
from shelfspark.plans.cascade import delete_requests
from shelfspark.plans.documents import Documents, isbn_candidates, read_feed
from shelfspark.plans.ingest import filter_accepted_works, deduplicate_load_list
from shelfspark.schema import PUBLISH_DATE, WID
from shelfspark.scratch import materialize
from shelfspark.sources.store import Store, Transaction
from shelfspark.streaming.job import StreamJob
from shelfspark.workflows.editing import write_cascade
from shelfspark.workflows.loading import REPORT, ListOrderError, write_load

STREAMED_WORKS = "streamed_works"
EDITION_CLAIMS = "edition_claims"
EDITION_REJECTS = "edition_rejects"

_LAST_POSITION_KEY = "stream:ingest_catalog:list_pos"


def ingest_catalog(
    store: Store, load_list_df: DataFrame, responses_df: DataFrame
) -> StreamJob:
    """Load works as their IDs arrive on a streamed load list. All responses must already exist.

    ``STREAMED_WORKS`` records whether each ID was accepted and how many ISBNs it added. Duplicate
    IDs later in the list are skipped. Files must arrive in list order: a batch with an entry that
    should already have been loaded fails with ``ListOrderError``.
    """
    documents = Documents(responses_df)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        listed_df = deduplicate_load_list(batch_df)
        loaded_df = semi_join(
            transaction.base.get(STREAMED_WORKS, like=listed_df),
            listed_df,
            "listed_wid",
        )
        loaded_df = loaded_df.select("listed_wid", F.col("list_pos").alias("loaded_at"))
        new_df = listed_df.join(loaded_df, "listed_wid", "left")
        new_df = new_df.filter("loaded_at is null or list_pos < loaded_at").drop(
            "loaded_at"
        )
        new_df = materialize(new_df)
        _advance_list_position(
            transaction, *new_df.agg(F.min("list_pos"), F.max("list_pos")).first()
        )
        write_load(transaction, new_df, documents)
        snapshot = transaction.preview()
        report_df = _with_isbns_added(
            snapshot.written(REPORT), snapshot.written("editions")
        )
        transaction.append(STREAMED_WORKS, report_df)

    return StreamJob("ingest_catalog", store, load_list_df, process_batch)


def _advance_list_position(
    transaction: Transaction, min_pos: int | None, max_pos: int | None
) -> None:
    """Advance the list's high-water mark. Raises ListOrderError if the batch starts below it."""
    if min_pos is None:
        return
    if min_pos < (
        loaded_pos := transaction.properties.get(_LAST_POSITION_KEY, min_pos)
    ):
        raise ListOrderError(
            f"List position {min_pos} arrived after {loaded_pos} had been loaded."
        )
    transaction.properties[_LAST_POSITION_KEY] = max_pos


def _with_isbns_added(report_df: DataFrame, new_editions_df: DataFrame) -> DataFrame:
    """Attribute each work's new ISBN count to the first accepted ID that resolved to that work."""
    accepted_df = filter_accepted_works(report_df).withColumn(
        "wid", trim_excess_padding(F.col("wid"), WID)
    )
    counts_df = new_editions_df.groupBy("wid").agg(F.count("*").alias("isbns_added"))
    attributed_df = first_by(accepted_df, "wid", "list_pos").join(counts_df, "wid")
    return (
        report_df.select(
            "listed_wid", "list_pos", (F.col("outcome") == "accepted").alias("accepted")
        )
        .join(attributed_df.select("listed_wid", "isbns_added"), "listed_wid", "left")
        .fillna({"isbns_added": 0})
    )


def load_editions(store: Store, responses_df: DataFrame) -> StreamJob:
    """Load new ISBNs from valid edition lists, keeping the candidate with the lowest fetch_seq.

    ``EDITION_CLAIMS`` tracks the candidate selected for each added ISBN, so that an earlier one can
    replace it if it arrives late. Invalid candidates are written to ``EDITION_REJECTS``.
    """
    wid = F.col("request_key")
    publish_date = F.col("publish_date")
    reject_reason = F.when(F.col("isbn10").isNull(), "invalid_isbn").when(
        too_long(wid, WID) | too_long(publish_date, PUBLISH_DATE), "value_does_not_fit"
    )
    order_by = ["fetch_seq", "entry_pos"]
    candidates_df = isbn_candidates(read_feed(responses_df, "editions")).select(
        "isbn10",
        trim_excess_padding(wid, WID).alias("wid"),
        trim_excess_padding(publish_date, PUBLISH_DATE).alias("publish_date"),
        *order_by,
        "isbn_pos",
        "raw_isbn",
        reject_reason.alias("reason"),
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        base = transaction.base
        invalid_df = batch_df.filter(F.col("reason").isNotNull()).drop("isbn10")
        rejects_df = base.get(EDITION_REJECTS, like=invalid_df)
        transaction.append(
            EDITION_REJECTS,
            deduplicate_new_rows(invalid_df, rejects_df, [*order_by, "isbn_pos"]),
        )

        valid_df = batch_df.filter(F.col("reason").isNull()).drop(
            "isbn_pos", "raw_isbn", "reason"
        )
        claims_df = materialize(
            semi_join(base.get(EDITION_CLAIMS, like=valid_df), valid_df, "isbn10")
        )
        preexisting_df = semi_join(base.editions, valid_df, "isbn10").join(
            claims_df, "isbn10", "left_anti"
        )
        eligible_df = skew_join(valid_df, preexisting_df, "isbn10", "left_anti")
        # A redelivered row ties with its existing claim, so break the tie in favor of the claim.
        combined_df = union_all(
            [claims_df, eligible_df.withColumn("new", F.lit(True))]
        ).fillna(False)
        upserts_df = materialize(
            first_by(combined_df, "isbn10", [*order_by, "new"])
            .filter("new")
            .drop("new")
        )
        transaction.offer(EDITION_CLAIMS, upserts_df, "isbn10", order_by)
        transaction.delete(
            "editions",
            claims_df.select("isbn10").join(upserts_df, "isbn10", "left_semi"),
        )
        transaction.append("editions", upserts_df)

    return StreamJob("load_editions", store, candidates_df, process_batch)


def cascade_delete(store: Store, edits_df: DataFrame) -> StreamJob:
    """Apply delete requests from the edit log, committing each batch's cascades atomically."""
    return StreamJob("cascade_delete", store, delete_requests(edits_df), write_cascade)
