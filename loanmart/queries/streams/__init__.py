"""Streaming queries, each run until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.sources.scratch import scratch_folder
from loanmart.sources.tables import CORRECTIONS, DELIVERIES, LEDGER
from loanmart.streaming.corrections import CorrectionUpsert
from loanmart.streaming.first_sightings import OutcomeMatcher, LedgerDeduplicator
from loanmart.streaming.layers import BronzeIngest, LabelFeed
from loanmart.streaming.monitors import ArrivalMonitor, BadRateCurve, LoanStatusMonitor


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered files into bronze and return record, file and loan counts per snapshot."""
    return BronzeIngest(
        DELIVERIES.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()


def stream_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ledger rows through silver into the label store and return its contents."""
    return LabelFeed(LEDGER.stream(spark, data_dir), scratch_folder(spark)).catch_up()


def stream_bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the bad-rate curve of completed loans."""
    return BadRateCurve(
        LEDGER.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()


def stream_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each loan's latest and worst status."""
    return LoanStatusMonitor(
        LEDGER.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily counts of total, late and undated rows."""
    return ArrivalMonitor(
        LEDGER.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated ledger rows, deduplicating those that the source resends."""
    ledger = LEDGER.stream(spark, data_dir, LedgerDeduplicator.batch_bytes(spark))
    return LedgerDeduplicator(ledger, scratch_folder(spark)).catch_up()


def stream_label_outcome_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each label to its loan's final outcome as soon as both have arrived."""
    return OutcomeMatcher(
        LEDGER.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order corrections, keeping the latest for each loan-month."""
    return CorrectionUpsert(
        CORRECTIONS.stream(spark, data_dir), scratch_folder(spark)
    ).catch_up()
