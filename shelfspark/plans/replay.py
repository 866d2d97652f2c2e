"""Replay the edit log in parallel, with the same result as applying the edits sequentially.

Authors only support deletes, so only the first delete of a stored author takes effect.

A work exists after a valid insert and does not exist after a delete, regardless of its prior state.
Its existence at any point therefore depends only on the most recent such edit.

ISBN edits depend on prior state: an insert takes effect only if the ISBN is absent, and the last
effective insert or reassignment determines which work's delete cascades to it. However, each
effective event uniquely determines the next. Every event is therefore linked to that successor, and
the effective events form a path from the stored state, which ``traverse_paths`` finds in O(log n)
iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.operators.graph import traverse_paths
from shelfspark.operators.joins import with_match_flag, semi_join, skew_join, union_all
from shelfspark.operators.ordering import (
    ORDINAL_SLICE_BITS,
    number_rows,
    with_nearest_non_null,
    with_sparse_ordinal,
)
from shelfspark.plans.edits import EDIT_LOG_COLUMNS, is_edit, parse_edits
from shelfspark.schema import RATINGS
from shelfspark.scratch import materialize

# Sequence number (``tick``) of the initial stored state; sorts before every edit.
_START_TICK = -1


@dataclass(frozen=True)
class ReplayResult:
    """The net changes from replaying an edit log.

    Attributes:
        outcomes: each edit as logged, with its ``outcome``, and a ``reason`` if it was rejected.
        removed: DataFrames of delete keys per table; a stored row matching any of them is deleted.
        added: rows to insert per table after the deletes.
        last_rid: the last rating id assigned.
    """

    outcomes: DataFrame
    removed: dict[str, list[DataFrame]]
    added: dict[str, DataFrame]
    last_rid: int


def replay(catalog: Catalog, edits: DataFrame) -> ReplayResult:
    """Compute the net changes to the catalogue from applying the edits in ``edit_id`` order."""
    edit_log = with_sparse_ordinal(parse_edits(edits), "edit_id")
    valid_edits = materialize(
        _with_work_state(edit_log.filter(F.col("invalid").isNull()), catalog.works)
    )

    def get_table_edits(table_name: str) -> DataFrame:
        return valid_edits.filter(F.col("table_name") == table_name)

    author_edits = _resolve_author_edits(get_table_edits("authors"), catalog.authors)
    work_edits = _judged(get_table_edits("works"), present=F.col("work_present"))
    rating_edits = _judged(get_table_edits("ratings"), present=F.lit(False))

    work_deletes = _filter_applied(work_edits).filter(F.col("op") == "delete")
    deleted_works = materialize(
        work_deletes.groupBy("wid").agg(F.min("tick").alias("work_ends"))
    )
    events = _build_edition_events(
        get_table_edits("editions"), catalog.editions, deleted_works
    )
    histories = materialize(_build_edition_histories(events))

    has_no_later_delete = F.col("work_ends").isNull()
    ratings, last_rid = number_rows(
        _filter_applied(rating_edits).select(
            "tick", "wid", "cnt", "avg_rating", "work_ends"
        ),
        "tick",
        "rid",
        after=catalog.last_id(RATINGS),
    )
    deleted_aids = _filter_applied(author_edits).select("aid")
    deleted_wids = deleted_works.select("wid")
    deleted_isbns = _find_deleted_isbns(catalog.editions, histories, deleted_wids)
    outcomes = [
        edit_log.filter(F.col("invalid").isNotNull()).withColumn(
            "outcome", F.lit("invalid")
        ),
        author_edits,
        work_edits,
        rating_edits,
        events.filter(F.col("edit_id").isNotNull()),
    ]
    return ReplayResult(
        outcomes=union_all(
            df.select(*EDIT_LOG_COLUMNS, "outcome", "reason") for df in outcomes
        ),
        removed={
            "authors": [deleted_aids],
            "works": [deleted_wids],
            "work_authors": [deleted_wids, deleted_aids],
            "bios": [deleted_aids],
            "ratings": [deleted_wids],
            "editions": [deleted_wids, histories.select("isbn10")],
            "digital_editions": [deleted_isbns],
            "physical_editions": [deleted_isbns],
        },
        added={
            "works": _filter_applied(work_edits).filter(
                (F.col("op") == "insert") & has_no_later_delete
            ),
            "ratings": ratings.filter(has_no_later_delete),
            "editions": histories.filter("alive"),
        },
        last_rid=last_rid,
    )


def _judged(edits: DataFrame, present: Column) -> DataFrame:
    """Add ``outcome`` to valid edits; ``present`` is whether the key exists just before the edit."""
    outcome = (
        F.when((F.col("op") == "insert") == present, "ignored")
        .when(F.col("reason").isNotNull(), "refused")
        .otherwise("applied")
    )
    classified = edits.withColumn("outcome", outcome)
    return classified.withColumn(
        "reason", F.when(F.col("outcome") == "refused", F.col("reason"))
    )


def _filter_applied(edits: DataFrame) -> DataFrame:
    return edits.filter(F.col("outcome") == "applied")


def _resolve_author_edits(deletes: DataFrame, authors: DataFrame) -> DataFrame:
    deletes = deletes.withColumn("aid", F.col("row_key"))
    first_deletes = (
        deletes.groupBy("aid").agg(F.min("tick").alias("tick")).join(authors, "aid")
    )
    return _judged(
        with_match_flag(deletes, first_deletes, "tick", "present"), F.col("present")
    )


def _with_work_state(valid_edits: DataFrame, works: DataFrame) -> DataFrame:
    """Add ``work_present`` and ``work_ends`` to edits that reference a work.

    ``work_present`` is whether the work exists just before the edit, and ``work_ends`` is the tick
    of its next delete. Rating and edition edits for a missing work get the reason ``unknown_work``.
    """
    is_delete = is_edit("delete", "works")
    is_valid_insert = is_edit("insert", "works") & F.col("reason").isNull()
    timeline = with_nearest_non_null(
        valid_edits.filter(F.col("wid").isNotNull()),
        "wid",
        "tick",
        ORDINAL_SLICE_BITS,
        before={"left_present": F.when(is_valid_insert, True).when(is_delete, False)},
        after={"work_ends": F.when(is_delete, F.col("tick"))},
    )
    is_orphan = (F.col("table_name") != "works") & ~F.col("work_present")
    edits_with_state = (
        with_match_flag(timeline, works, "wid", "stored")
        .withColumn("work_present", F.coalesce("left_present", "stored"))
        .withColumn("reason", F.coalesce("reason", F.when(is_orphan, "unknown_work")))
        .drop("left_present", "stored")
    )
    return union_all([edits_with_state, valid_edits.filter(F.col("wid").isNull())])


def _build_edition_events(
    edits: DataFrame, editions: DataFrame, deleted_works: DataFrame
) -> DataFrame:
    """Build the events for each edited ISBN: initial state, edits and potential cascading deletes.

    ``alive`` is whether the ISBN exists after the event, or null if the event is not on the path
    of effective events.
    """
    edits = edits.withColumn("isbn10", F.col("row_key"))
    assigns_work = F.col("sets_wid") & F.col("reason").isNull()
    edits = edits.withColumn(
        "alive", F.when(assigns_work, True).when(F.col("op") == "delete", False)
    )

    existing = skew_join(
        semi_join(editions, edits, "isbn10"), deleted_works, "wid", "left"
    )
    initial_states = edits.select("isbn10").distinct().join(existing, "isbn10", "left")
    initial_states = initial_states.withColumns(
        {"tick": F.lit(_START_TICK).cast("long"), "alive": F.col("wid").isNotNull()}
    )
    initial_states = materialize(initial_states)
    cascade_deletes = (
        union_all([edits, initial_states])
        .filter(F.col("alive") & F.col("work_ends").isNotNull())
        .select("isbn10", F.col("work_ends").alias("tick"), F.lit(False).alias("alive"))
        .distinct()
    )
    events = materialize(union_all([edits, initial_states, cascade_deletes]))

    path = traverse_paths(
        _find_successors(events),
        initial_states.select("isbn10", F.col("tick").alias("node")),
        "isbn10",
    )
    events = with_match_flag(
        events, path.toDF("isbn10", "tick"), ["isbn10", "tick"], "counts"
    )
    events = events.withColumn("alive", F.when(F.col("counts"), F.col("alive")))
    events = with_nearest_non_null(
        events, "isbn10", "tick", ORDINAL_SLICE_BITS, before={"present": F.col("alive")}
    )
    return materialize(_judged(events, F.col("present")))


def _find_successors(events: DataFrame) -> DataFrame:
    """Return (isbn10, node, target) edges from each event to the next to take effect if it does."""
    is_insert = F.col("op") == "insert"
    timeline = with_nearest_non_null(
        events.filter(F.col("alive").isNotNull()),
        "isbn10",
        "tick",
        ORDINAL_SLICE_BITS,
        after={
            "next_insert": F.when(is_insert, F.col("tick")),
            "next_move_or_delete": F.when(~is_insert, F.col("tick")),
        },
    )
    target_if_present = F.least("next_move_or_delete", "work_ends")
    target = F.when(F.col("alive"), target_if_present).otherwise(F.col("next_insert"))
    return timeline.select(
        "isbn10", F.col("tick").alias("node"), target.alias("target")
    )


def _build_edition_histories(events: DataFrame) -> DataFrame:
    """Aggregate events into the final values for each edited ISBN.

    ``alive`` is whether the ISBN exists after the replay, and ``died`` whether it was ever deleted.
    """
    tick, is_present = F.col("tick"), F.col("alive")
    sets_date = (tick == _START_TICK) | (
        F.col("sets_date") & (F.col("outcome") == "applied")
    )
    return events.groupBy("isbn10").agg(
        F.max_by("wid", F.when(is_present, tick)).alias("wid"),
        F.max_by("publish_date", F.when(sets_date, tick)).alias("publish_date"),
        F.max_by(is_present, F.when(is_present.isNotNull(), tick)).alias("alive"),
        (F.count_if(~is_present & (tick != _START_TICK)) > 0).alias("died"),
    )


def _find_deleted_isbns(
    editions: DataFrame, histories: DataFrame, deleted_works: DataFrame
) -> DataFrame:
    """Return the ISBNs deleted at any point. Reinserting one does not restore its format rows."""
    deleted_work_editions = skew_join(editions, deleted_works, "wid", "left_semi")
    unedited = deleted_work_editions.join(histories, "isbn10", "left_anti")
    return materialize(union_all([unedited, histories.filter("died")]).select("isbn10"))
