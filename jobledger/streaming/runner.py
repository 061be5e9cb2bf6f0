"""Write a stream to tables with exactly-once semantics.

On restart, Spark replays the last micro-batch with the same batch ID. Each table commit records
its batch ID, so a table skips any batch it has already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jobledger.scratch import temporary_results
from jobledger.storage import Table

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its batch ID, which is stable across replays."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> dict:
        """Commit metadata to attach to every write from this batch."""
        return {_LAST_BATCH_KEY: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether the table has already committed this batch."""
        return table.mark(_LAST_BATCH_KEY, -1) >= self.number


def run_stream(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Run `process_batch` on all available data, or indefinitely at trigger interval `every`.

    `table` must be the last table that `process_batch` commits to. The checkpoint is stored in its
    directory so that stream offsets and table data always stay together.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id)
        if not batch.is_in(table):
            with temporary_results():
                process_batch(batch)
        elif output_mode == "update":
            # The state store only advances if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    table.create()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
