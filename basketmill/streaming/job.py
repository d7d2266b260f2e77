"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketmill.plans.workspace import scratch
from basketmill.sources import files
from basketmill.sources.load_log import LoadLog
from basketmill.streaming.inputs import BATCH_BYTES, replay_as_stream


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes on restart.

    ``settings`` are the parameters its stored results depend on. Resuming fails if they change.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self.spark = spark
        self.folder = folder
        self.settings = {"job": type(self).__name__, **settings}

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, optionally with a ``trigger_interval`` such as ``"5 minutes"``.

        Without an interval, the query processes all available data and stops.
        """
        files.pin_settings(self.spark, f"{self.folder}/settings.json", self.settings)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(
        self, path: str, schema: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Run the job on a stored table. Call again to resume an interrupted backfill."""
        return self.run(
            replay_as_stream(
                self.spark, path, schema, f"{self.folder}/backfill", batch_bytes
            )
        )

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""


class TableJob(StreamJob):
    """A streaming job that commits each micro-batch to merge tables under a load ID.

    Spark replays an unfinished batch with the same batch ID, and tables skip loads they have
    already committed. This gives exactly-once semantics wherever the job is interrupted.

    Each batch deletes its own checkpoints. Parts of ``tables`` that it supersedes are deleted by
    the next batch, if this run wrote them, so a result already read stays valid for one more batch.
    """

    tables: Sequence[LoadLog] = ()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._take_batch)

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Process and commit one micro-batch."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        for table in self.tables:
            table.clean_up()
        with scratch(self.spark):
            self.process(batch_df, f"batch-{batch_id}")
