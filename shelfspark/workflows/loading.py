"""Load listed works from landed responses into a store: in one commit, in batches or as a retry."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import schema
from shelfspark.plans import ingest
from shelfspark.plans.documents import FEEDS, Documents, filter_responses_for_load
from shelfspark.plans.ingest import RatingMode
from shelfspark.plans.integrity import require_valid_isbns
from shelfspark.schema import TABLES, Table
from shelfspark.scratch import materialize, temporary_tables
from shelfspark.session import run_concurrently, map_concurrently
from shelfspark.sources.store import Snapshot, Store, Transaction

REPORT = "load_report"
REJECTS = "load_rejects"
# Listed ids that have already added a rating. Written in the same commit as the ratings.
RATED = "load_rated"
ALL_OUTPUTS = (*TABLES, REPORT, REJECTS)

_FEEDS_WITHOUT_BIOS = ("works", "authors", "ratings", "editions")
# A work takes about ten requests. With far more responses than that, most are for unlisted works.
_PREFILTER_RESPONSES_PER_WORK = 100


class ListOrderError(ValueError):
    """Raised when a load list has changed within the range that was already loaded."""


@dataclass(frozen=True)
class _LoadWriter:
    """Writes the new rows for validated works. Inputs shared by tables are materialized once."""

    transaction: Transaction
    verdicts: DataFrame
    documents: Documents
    outputs: Collection[str]
    rating_mode: RatingMode
    is_retry: bool

    @property
    def stored(self) -> Snapshot:
        return self.transaction.base

    @property
    def accepted(self) -> DataFrame:
        return ingest.filter_accepted_works(self.verdicts)

    def write(self) -> None:
        run_concurrently(
            self.stored.spark, self._works, self._authors, self._ratings, self._editions
        )

    def _wanted(self, *table_names: str) -> list[str]:
        return [name for name in table_names if name in self.outputs]

    def _append(self, **plans: Callable[[], DataFrame]) -> None:
        def append_table(name: str) -> None:
            self.transaction.append(name, plans[name]())

        map_concurrently(self.stored.spark, append_table, self._wanted(*plans))

    def _works(self) -> None:
        self._append(
            works=lambda: ingest.get_new_works(self.accepted, self.stored.works),
            load_report=lambda: ingest.load_report(self.verdicts),
            load_rejects=lambda: ingest.build_rejects(self.verdicts, self.documents),
        )

    def _authors(self) -> None:
        if self._wanted("authors", "work_authors", "bios"):
            credits = materialize(
                ingest.get_author_credits(self.accepted, self.documents)
            )
            self._append(
                authors=lambda: ingest.get_new_authors(credits, self.stored.authors),
                work_authors=lambda: ingest.get_new_links(
                    credits, self.stored.work_authors
                ),
                bios=lambda: self._numbered_bios(credits),
            )

    def _numbered_bios(self, credits: DataFrame) -> DataFrame:
        texts = materialize(ingest.bio_offers(credits, self.documents))
        bios = ingest.get_new_bios(
            credits, texts, self.stored.bios, self.stored.last_id(schema.BIOS)
        )
        self.transaction.set_last_id(schema.BIOS, bios.last)
        return bios.rows

    def _ratings(self) -> None:
        if self._wanted("ratings"):
            last_rid = self.stored.last_id(schema.RATINGS)
            works = self.accepted
            if self.is_retry:
                works = works.join(
                    self.stored.get(RATED, like=works), "listed_wid", "left_anti"
                )
            ratings = ingest.get_new_ratings(
                works, self.documents, self.stored.ratings, last_rid, self.rating_mode
            )
            run_concurrently(
                self.stored.spark,
                lambda: self.transaction.append_numbered(schema.RATINGS, ratings),
                lambda: self.transaction.append(
                    RATED, ratings.rows.select("listed_wid")
                ),
            )

    def _editions(self) -> None:
        if self._wanted("editions", "digital_editions", "physical_editions"):
            candidates = materialize(ingest.isbn_offers(self.accepted, self.documents))
            require_valid_isbns(candidates)
            self._append(
                editions=lambda: ingest.get_new_editions(
                    candidates, self.stored.editions
                ),
                digital_editions=lambda: self._formats(
                    candidates, "digital", schema.DIGITAL
                ),
                physical_editions=lambda: self._formats(
                    candidates, "physical", schema.PHYSICAL
                ),
            )

    def _formats(self, candidates: DataFrame, kind: str, table: Table) -> DataFrame:
        return ingest.get_new_formats(candidates, kind, self.stored[table.name]).toDF(
            *table.columns
        )


def _get_required_documents(
    load_list: DataFrame, responses: DataFrame, feeds: Collection[str] = FEEDS
) -> Documents:
    """Return a load list's documents, prefiltering for short lists to avoid parsing everything."""
    n_works, n_responses = run_concurrently(
        responses.sparkSession, load_list.count, responses.count
    )
    if n_responses > _PREFILTER_RESPONSES_PER_WORK * n_works > 0:
        responses = filter_responses_for_load(load_list, responses)
    return Documents(responses, feeds)


def write_load(
    transaction: Transaction,
    entries: DataFrame,
    documents: Documents,
    outputs: Collection[str] = ALL_OUTPUTS,
    rating_mode: RatingMode = RatingMode.APPEND,
    is_retry: bool = False,
) -> None:
    """Validate (listed_wid, list_pos) entries and write the results, without committing."""
    with temporary_tables(transaction.spark):
        validated = materialize(ingest.validate_works(entries, documents))
        _LoadWriter(
            transaction, validated, documents, outputs, rating_mode, is_retry
        ).write()


def load(
    store: Store,
    load_list: DataFrame,
    responses: DataFrame,
    outputs: Collection[str] = ALL_OUTPUTS,
    rating_mode: RatingMode = RatingMode.APPEND,
) -> Snapshot:
    """Load the listed works in one commit, writing all eight tables, the report and the rejects.

    Pass ``outputs`` to rebuild only a subset of the tables. The returned snapshot's
    ``written(REPORT)`` and ``written(REJECTS)`` describe this load.
    """
    transaction = store.begin()
    with temporary_tables(store.spark):
        feeds = FEEDS if "bios" in outputs else _FEEDS_WITHOUT_BIOS
        documents = _get_required_documents(load_list, responses, feeds)
        write_load(
            transaction,
            ingest.deduplicate_load_list(load_list),
            documents,
            outputs,
            rating_mode,
        )
    return transaction.commit()


def retry(
    store: Store,
    load_list: DataFrame,
    responses: DataFrame,
    rating_mode: RatingMode = RatingMode.APPEND,
) -> Snapshot:
    """Reload a list in one commit to pick up late-arriving works and child records.

    A listed id that added a rating in an earlier load does not add another, and existing rows are
    never updated, so nothing is added unless there are new responses. The list's rows in the report
    and the rejects are replaced with this run's results.
    """
    transaction = store.begin()
    entries = ingest.deduplicate_load_list(load_list)
    with temporary_tables(store.spark):
        documents, _ = run_concurrently(
            store.spark,
            lambda: _get_required_documents(load_list, responses),
            lambda: transaction.delete([REPORT, REJECTS], entries.select("listed_wid")),
        )
        write_load(
            transaction, entries, documents, rating_mode=rating_mode, is_retry=True
        )
    return transaction.commit()


class BatchedLoad:
    """A resumable load that commits one batch at a time, in list order.

    The last loaded position is checkpointed under ``name`` in the same commit as the batch's rows
    and ids, so restarting with the same name loads every work exactly once. A fingerprint of the
    loaded entries is also saved: new entries may be appended to the list, but changing loaded ones
    raises ``ListOrderError``. Use ``retry`` for responses that arrive after their batch.
    """

    def __init__(
        self,
        store: Store,
        load_list: DataFrame,
        responses: DataFrame,
        name: str,
        rating_mode: RatingMode = RatingMode.APPEND,
    ):
        self._store = store
        self._listed = materialize(ingest.deduplicate_load_list(load_list))
        self._progress = f"load:{name}"
        self._entries_done = f"load-fingerprint:{name}"
        self._rating_mode = rating_mode
        properties = store.latest().properties
        fingerprint = properties.get(self._entries_done)
        if fingerprint and fingerprint != self._fingerprint(properties[self._progress]):
            raise ListOrderError(
                f"Another list was loaded as {name}; give this one a new name."
            )
        self._documents = _get_required_documents(load_list, responses)

    def _fingerprint(self, end_pos: int) -> list[int]:
        entries = self._listed.filter(F.col("list_pos") <= end_pos)
        return list(
            entries.agg(F.count("*"), F.bit_xor(F.xxhash64(*entries.columns))).first()
        )

    def _remaining(self, snapshot: Snapshot) -> DataFrame:
        offset = snapshot.properties.get(self._progress)
        return (
            self._listed
            if offset is None
            else self._listed.filter(F.col("list_pos") > offset)
        )

    def batch_ends(self, batches: int) -> list[int]:
        """Return the end positions of up to ``batches`` similar-size batches of remaining works."""
        if batches < 1:
            raise ValueError(f"A load needs at least one batch, not {batches}.")
        quantiles = [(index + 1) / batches for index in range(batches)]
        remaining = self._remaining(self._store.latest())
        bounds = remaining.agg(
            F.percentile_approx("list_pos", quantiles), F.max("list_pos")
        )
        splits, end = bounds.first()
        return (
            []
            if end is None
            else sorted({min(split, end) for split in splits[:-1]} | {end})
        )

    def write_batch(
        self, end_pos: int, outputs: Collection[str] = ALL_OUTPUTS
    ) -> Transaction:
        """Write the remaining works through ``end_pos``. Changes are not visible until commit."""
        transaction = self._store.begin()
        batch = self._remaining(transaction.base).filter(F.col("list_pos") <= end_pos)
        fingerprint, _ = run_concurrently(
            transaction.spark,
            lambda: self._fingerprint(end_pos),
            lambda: write_load(
                transaction, batch, self._documents, outputs, self._rating_mode
            ),
        )
        transaction.properties |= {
            self._progress: end_pos,
            self._entries_done: fingerprint,
        }
        return transaction

    def finish(self, batches: int) -> Snapshot:
        """Load all remaining works. This is a no-op if the load is already complete."""
        for end_pos in self.batch_ends(batches):
            self.write_batch(end_pos).commit()
        return self._store.latest()
