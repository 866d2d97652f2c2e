"""Write a stream to a store, applying each micro-batch exactly once.

Arbitrarily late data is accepted, so no watermark could evict streaming state. Jobs keep their
state in the store's tables instead, where it is committed atomically with their results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfspark.scratch import materialize, temporary_tables
from shelfspark.sources.store import Snapshot, Store, Transaction
from shelfspark.workflows.publishing import compact


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies its micro-batches to a store.

    The Spark checkpoint is stored under the store's root. Each commit records its batch ID, so
    batches replayed after a restart are detected and skipped. Batches only add files, so the store
    is compacted every ``compact_every`` batches.
    """

    name: str
    store: Store
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    compact_every: int = 500

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        checkpoint_dir = f"{self.store.root}/streams/{self.name}"
        has_run = self._progress in self.store.latest().properties
        if has_run and not self.store.files.exists(checkpoint_dir):
            # Batch IDs would restart from 0, and new rows would be skipped as already committed.
            raise FileNotFoundError(
                f"The job has run, but its checkpoint {checkpoint_dir} is gone."
            )
        return (
            self.stream.writeStream.foreachBatch(self.commit_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Snapshot:
        """Process all new data since the last run, then stop and return the latest snapshot."""
        self.start(availableNow=True).awaitTermination()
        if self._progress not in self.store.latest().properties:
            # No input files have arrived yet. Commit an empty batch to create the job's tables.
            self.commit_batch(
                self.store.spark.createDataFrame([], self.stream.schema), -1
            )
        return self.store.latest()

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        transaction = self.store.begin()
        last_batch_id = transaction.properties.get(self._progress)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        with temporary_tables(self.store.spark):
            self.apply(transaction, materialize(batch_df))
        transaction.properties[self._progress] = batch_id
        transaction.commit()
        if batch_id > 0 and batch_id % self.compact_every == 0:
            compact(self.store)

    @property
    def _progress(self) -> str:
        return f"stream:{self.name}"
