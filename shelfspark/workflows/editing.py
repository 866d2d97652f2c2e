"""Apply the edit log or rating polls to a store. Each job runs as a single commit.

Processed edit ids are written to ``PROCESSED_EDITS`` in the same commit as the data. This makes
reruns idempotent: running a job again with the same or a longer log never applies an edit twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import number_rows
from shelfspark.plans import edits as edit_plans
from shelfspark.plans.cascade import CascadeDelete, delete_requests
from shelfspark.plans.ratings import get_refreshed_ratings
from shelfspark.plans.replay import replay
from shelfspark.schema import RATINGS
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.session import run_concurrently, map_concurrently
from shelfspark.sources.store import Snapshot, Store, Transaction

PROCESSED_EDITS = "handled_edits"
REJECTED_EDITS = "refused_edits"
OUTCOMES = "edit_outcomes"
RATING_CHANGES = "rating_changes"


def _filter_unprocessed(transaction: Transaction, edits: DataFrame) -> DataFrame:
    return edits.join(
        transaction.base.get(PROCESSED_EDITS, like=edits), "edit_id", "left_anti"
    )


def _commit_edits(
    transaction: Transaction,
    parsed_edits: DataFrame,
    apply_edits: Callable[[DataFrame], None],
) -> Snapshot:
    """Validate all edits, then quarantine rejected ones and apply the rest via ``apply_edits``."""
    with temporary_tables(transaction.spark):
        validated = materialize(parsed_edits)
        run_concurrently(
            transaction.spark,
            lambda: apply_edits(validated),
            lambda: transaction.append(REJECTED_EDITS, edit_plans.refused(validated)),
            lambda: transaction.append(PROCESSED_EDITS, validated.select("edit_id")),
        )
    return transaction.commit()


def insert_works(store: Store, edits: DataFrame) -> Snapshot:
    """Apply work inserts, skipping those whose wid already exists."""
    transaction = store.begin()
    parsed = edit_plans.work_inserts(_filter_unprocessed(transaction, edits))

    def apply_edits(validated: DataFrame) -> None:
        transaction.append(
            "works", edit_plans.inserted_works(validated, transaction.base.works)
        )

    return _commit_edits(transaction, parsed, apply_edits)


def upsert_editions(store: Store, edits: DataFrame) -> Snapshot:
    """Apply edition inserts and updates in order, enforcing ISBN and foreign key constraints."""
    transaction = store.begin()
    parsed = edit_plans.edition_upserts(
        _filter_unprocessed(transaction, edits), transaction.base.works
    )

    def apply_edits(validated: DataFrame) -> None:
        upserts = materialize(
            edit_plans.edited_editions(validated, transaction.base.editions)
        )
        transaction.upsert("editions", upserts, ["isbn10"])

    return _commit_edits(transaction, parsed, apply_edits)


def append_ratings(store: Store, edits: DataFrame) -> Snapshot:
    """Apply rating inserts, filling omitted columns with defaults and assigning new ids."""
    transaction = store.begin()
    parsed = edit_plans.rating_inserts(
        _filter_unprocessed(transaction, edits), transaction.base.works
    )

    def apply_edits(validated: DataFrame) -> None:
        new_ratings = edit_plans.inserted_ratings(
            validated, transaction.base.last_id(RATINGS)
        )
        transaction.append_numbered(RATINGS, new_ratings)

    return _commit_edits(transaction, parsed, apply_edits)


def write_cascade(transaction: Transaction, requests: DataFrame) -> CascadeDelete:
    """Delete the requested rows and their dependents from all tables, without committing."""
    cascade = CascadeDelete(transaction.base, requests)
    map_concurrently(
        transaction.spark, lambda args: transaction.delete(*args), cascade.removals()
    )
    return cascade


def cascade_delete(store: Store, edits: DataFrame) -> DataFrame:
    """Apply deletes, cascading to dependent rows, and return the deleted rows."""
    transaction = store.begin()
    deletes = _filter_unprocessed(
        transaction, edits.filter(edit_plans.is_edit("delete"))
    )
    cascade, _ = run_concurrently(
        store.spark,
        lambda: write_cascade(transaction, delete_requests(deletes)),
        lambda: transaction.append(
            PROCESSED_EDITS, deletes.select("edit_id").distinct()
        ),
    )
    transaction.commit()
    return cascade.removed_rows()


def replay_edits(store: Store, edits: DataFrame) -> Snapshot:
    """Apply all edits in order across tables, recording each edit's result in ``OUTCOMES``."""
    transaction = store.begin()
    with temporary_tables(store.spark):
        result = replay(transaction.base, _filter_unprocessed(transaction, edits))
        rows_to_append = {
            **result.added,
            PROCESSED_EDITS: result.outcomes.select("edit_id"),
            OUTCOMES: result.outcomes.select("edit_id", "outcome"),
            REJECTED_EDITS: edit_plans.refused(result.outcomes),
        }

        def apply_changes(table_name: str) -> None:
            if table_name in result.removed:
                transaction.delete(table_name, *result.removed[table_name])
            if table_name in rows_to_append:
                transaction.append(table_name, rows_to_append[table_name])

        map_concurrently(store.spark, apply_changes, {*result.removed, *rows_to_append})
    transaction.set_last_id(RATINGS, result.last_rid)
    return transaction.commit()


def refresh_ratings(store: Store, responses: DataFrame) -> Snapshot:
    """Keep one rating per work, from its latest poll, and record changes in ``RATING_CHANGES``.

    A work keeps its existing rating id; a newly rated work is assigned the next id.
    """
    transaction = store.begin()
    transaction.replace(
        RATING_CHANGES, get_refreshed_ratings(transaction.base, responses)
    )
    ratings = transaction.preview()[RATING_CHANGES]
    is_new = F.col("rid").isNull()
    with temporary_tables(store.spark):
        transaction.replace("ratings", ratings.filter(~is_new))
        last_rid = transaction.base.last_id(RATINGS)
        new_ratings = number_rows(ratings.filter(is_new), "wid", "rid", last_rid)
        transaction.append_numbered(RATINGS, new_ratings)
    return transaction.commit()
