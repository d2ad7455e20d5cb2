"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from repoweave.sources.scratch import Trail, scratch_scope


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into stored tables under ``path``.

    Spark tracks processed input in a checkpoint under the same path and replays any unfinished batch
    on restart. Every job handles replayed batches idempotently, so no records are lost or duplicated.
    No job sets a watermark, so late records are always processed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def begin(self) -> None:
        """Initialize any state required before the first batch. Also called on every restart."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``on_batch``."""
        return stream_df

    @abstractmethod
    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result of the batches processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        self.begin()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so its stateful operators run only once. Reading it back gives accurate
            # size statistics and binds it to the job's own session, where AQE handles skewed keys.
            with scratch_scope():
                self.on_batch(Trail(self.spark).save(batch_df).rows, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
