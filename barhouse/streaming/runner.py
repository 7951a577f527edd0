"""Helpers for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """Start streaming queries with a checkpoint location and a trigger.

    `every` is a processing-time interval such as "1 minute". Without it, the query processes all
    available data and stops; the next run resumes from the checkpoint.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query whose sink is already configured."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` on each micro-batch.

        `write_batch` must be idempotent: a restart may replay the last batch with the same id.
        """
        return self.start(stream.writeStream.foreachBatch(write_batch))
