"""Streaming ingestion into the mart's layers, alongside data written by batch jobs.

These jobs are append-only and stateless apart from their offsets. They must not run while a batch
job writes the same snapshots, and a crashed stream must be restarted before any such job runs.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from loanmart.frames import create_empty_df, union_by_name
from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.operators.deliveries import parse_accepted_files, get_rejected_files
from loanmart.operators.labels import label_rows
from loanmart.operators.silver import transform_to_silver
from loanmart.plans.mart import Mart
from loanmart.policy import CALENDAR, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import DELIVERY_SCHEMA
from loanmart.sources.snapshots import rebalance_by_snapshot
from loanmart.streaming.job import StreamJob
from loanmart.streaming.logs import BatchLog

log = logging.getLogger(__name__)


class LayerFeed(StreamJob):
    """Writes a stream to the mart at `path`. Streams sharing a mart each need a unique `name`."""

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        name: str,
        definition: LabelDefinition = STANDARD_LABEL,
    ):
        super().__init__(rows, path)
        self.name = name
        self.mart = Mart(self.spark, path, definition)

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/_checkpoints/{self.name}"


class BronzeIngest(LayerFeed):
    """Appends records from delivered files to bronze, partitioned by each record's date."""

    def __init__(self, deliveries_df: DataFrame, path: str, name: str = "deliveries"):
        super().__init__(deliveries_df, path, name)
        schema = get_rejected_files(deliveries_df).schema
        self.rejected = BatchLog(self.spark, f"{path}/rejected/{name}", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        null_date_metrics = Observation()
        bronze_df = rebalance_by_snapshot(to_bronze(parse_accepted_files(batch_df)))
        bronze_df = bronze_df.observe(
            null_date_metrics, count_if(isnull("snapshot_date")).alias("rows")
        )
        if self.mart.bronze.append(bronze_df, self.name, batch_id):
            log.info(
                "batch %d: %d records have no readable date",
                batch_id,
                null_date_metrics.get["rows"],
            )
        self.rejected.append(get_rejected_files(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return the row count and distinct file and loan counts for each bronze snapshot."""
        file_id_template_df = create_empty_df(self.spark, DELIVERY_SCHEMA).select(
            "file_id"
        )
        return (
            union_by_name([self.mart.bronze.read(), file_id_template_df])
            .groupBy("snapshot_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("file_id").alias("file_count"),
                count_distinct("loan_id").alias("loan_count"),
            )
        )


class LabelFeed(LayerFeed):
    """Appends incoming ledger rows to silver and their labels to the label store."""

    def __init__(
        self,
        ledger_df: DataFrame,
        path: str,
        dates: Sequence[date] = CALENDAR,
        definition: LabelDefinition = STANDARD_LABEL,
        name: str = "ledger",
    ):
        super().__init__(
            filter_by_snapshot_dates(to_bronze(ledger_df), dates),
            path,
            name,
            definition,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        silver = self.mart.silver
        manifests = silver.receipts(silver.dates()).values()
        column_types = {
            field.name: field.dataType
            for manifest in manifests
            for field in manifest.schema
        }
        silver.append(
            transform_to_silver(rebalance_by_snapshot(batch_df), column_types),
            self.name,
            batch_id,
        )
        labels_df = label_rows(transform_to_silver(batch_df), self.mart.definition)
        self.mart.gold.append(rebalance_by_snapshot(labels_df), self.name, batch_id)

    def result(self) -> DataFrame:
        """Return the contents of the label store."""
        return self.mart.gold.read()


class MartFeed(LabelFeed):
    """A `LabelFeed` that also writes to bronze, so rebuilding silver preserves streamed rows."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mart.bronze.append(rebalance_by_snapshot(batch_df), self.name, batch_id)
        super().store(batch_df, batch_id)
