"""Write a stream to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routebook.session import override_shuffle_partitions
from routebook.sinks.tables import StoredTable, batch_label


@dataclass(frozen=True)
class Feed:
    """A stream and the handler that merges its micro-batches into stored tables.

    On restart, Spark replays the unfinished micro-batch with the same rows and label. ``apply`` passes
    that label to every commit, making writes idempotent: a table skips any batch it has already committed.

    Attributes:
        folder: Directory for the tables and the stream's checkpoint, which must be kept or deleted together.
        stream: The streaming DataFrame. For aggregations, each batch contains the updated groups.
        apply: Called with each micro-batch and its label.
        result: Reads the current result from the stored tables.
        tables: The stored tables that ``apply`` commits to.
        state_partitions: Number of state store partitions, for aggregations with little state.
            Spark would otherwise open and commit one state store per shuffle partition of the session.
    """

    folder: str
    stream: DataFrame
    apply: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]
    tables: Sequence[StoredTable]
    state_partitions: int | None = None

    def start(
        self, interval: str | None = None, *, expire: bool = False
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        The query triggers every ``interval`` (such as ``"1 minute"``) or, without one, runs until caught up.
        With ``expire``, each batch first deletes files that earlier batches of this feed wrote and superseded.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in self.tables if expire else ():
                table.expire()
            self.apply(batch_df, batch_label(batch_id))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with override_shuffle_partitions(
            self.stream.sparkSession, self.state_partitions
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()
