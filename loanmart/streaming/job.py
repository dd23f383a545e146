"""Base class for checkpointed streaming jobs, and shared state store settings."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanmart.session import with_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
# For state that grows with the loan portfolio. RocksDB keeps it off-heap, and changelog
# checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# For state with one row per month or day. Each partition writes checkpoint files in every batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under `path`.

    A job recreated with the same path resumes from the checkpoint. No job sets a watermark,
    because ledger rows can arrive months late and must never be dropped.
    """

    output_mode = "append"
    # Spark config overrides for this job. The caller's session is not modified.
    settings: Mapping[str, str] = {}

    def __init__(self, rows: DataFrame, path: str):
        self.spark = rows.sparkSession
        self.path = str(path)
        self._rows = rows

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/_checkpoint"

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given Spark trigger, such as `processingTime="5 minutes"`."""
        stream_df = (
            with_settings(self._rows, self.settings) if self.settings else self._rows
        )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
