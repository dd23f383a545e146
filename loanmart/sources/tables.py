"""The lender's input tables, each a Parquet file or directory under a common data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanmart import schemas
from loanmart.session import get_compressed_split_settings, read_with_settings

# Streams process a backlog in batches of about this size, so a failure only replays one batch.
BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema, so reads skip schema inference."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table in splits small enough for a task to sort or aggregate in memory."""

        def read(session: SparkSession) -> DataFrame:
            return session.read.schema(self.schema).parquet(
                f"{data_dir}/{self.name}.parquet"
            )

        return read_with_settings(spark, get_compressed_split_settings(spark), read)

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        # The file source treats a plain path as a directory; a glob can also match a single file.
        return self.stream_from(
            spark, f"{data_dir}/{{{self.name}.parquet}}", bytes_per_batch
        )

    def stream_from(
        self, spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream files with this table's schema from an arbitrary path."""

        def read(session: SparkSession) -> DataFrame:
            reader = session.readStream.option("maxBytesPerTrigger", bytes_per_batch)
            return reader.schema(self.schema).parquet(path)

        return read_with_settings(spark, get_compressed_split_settings(spark), read)


LEDGER = InputTable("loan_ledger", schemas.LEDGER_SCHEMA)
CORRECTIONS = InputTable("ledger_corrections", schemas.CORRECTION_SCHEMA)
DELIVERIES = InputTable("ledger_files", schemas.DELIVERY_SCHEMA)
DEFINITIONS = InputTable("label_definitions", schemas.DEFINITION_SCHEMA)
REQUESTS = InputTable("backfill_requests", schemas.REQUEST_SCHEMA)
INPUT_TABLES = (LEDGER, CORRECTIONS, DELIVERIES, DEFINITIONS, REQUESTS)
