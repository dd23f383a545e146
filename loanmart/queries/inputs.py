"""Helpers that prepare the ledger as query input, either as DataFrames or as stored layers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.operators.labels import (
    get_complete_definitions,
    get_incomplete_definitions,
    label_rows,
)
from loanmart.operators.loan_months import PRECEDENCE, loan_months
from loanmart.operators.silver import transform_to_silver
from loanmart.plans.layers import build_bronze
from loanmart.policy import CALENDAR
from loanmart.sources.ledger_csv import write_ledger_csv
from loanmart.sources.scratch import scratch_folder
from loanmart.sources.set_aside import quarantine_rows
from loanmart.sources.snapshots import (
    BRONZE,
    GOLD,
    SILVER,
    Layer,
    SnapshotStore,
    rebalance_by_snapshot,
)
from loanmart.sources.tables import DEFINITIONS, LEDGER


def read_bronze(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = CALENDAR
) -> DataFrame:
    return filter_by_snapshot_dates(to_bronze(LEDGER.read(spark, data_dir)), dates)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform_to_silver(read_bronze(spark, data_dir))


def read_loan_months(
    spark: SparkSession, data_dir: str, needs: Sequence[str] = PRECEDENCE
) -> DataFrame:
    return loan_months(read_silver(spark, data_dir), needs)


def read_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete label definitions, quarantining and reporting incomplete ones."""
    df = DEFINITIONS.read(spark, data_dir)
    quarantine_rows(
        get_incomplete_definitions(df),
        scratch_folder(spark),
        "definitions lack a parameter",
    )
    return get_complete_definitions(df)


def export_ledger(spark: SparkSession, data_dir: str) -> str:
    """Export the ledger unchanged in the lender's CSV delivery format and return the path."""
    path = f"{scratch_folder(spark)}/ledger"
    write_ledger_csv(LEDGER.read(spark, data_dir), path, gzip=True)
    return path


def create_scratch_store(spark: SparkSession, layer: Layer) -> SnapshotStore:
    return SnapshotStore(spark, scratch_folder(spark), layer)


def stored(df: DataFrame, layer: Layer) -> SnapshotStore:
    """Write `df` to a new scratch store covering every date in `CALENDAR`, and return the store."""
    store = create_scratch_store(df.sparkSession, layer)
    store.replace(rebalance_by_snapshot(df), CALENDAR)
    return store


def build_bronze_store(
    spark: SparkSession, data_dir: str, dates: Sequence[date]
) -> SnapshotStore:
    return build_bronze(
        LEDGER.read(spark, data_dir), create_scratch_store(spark, BRONZE), dates
    ).store


def build_silver_store(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = CALENDAR
) -> SnapshotStore:
    store = create_scratch_store(spark, SILVER)
    store.replace(
        transform_to_silver(rebalance_by_snapshot(read_bronze(spark, data_dir, dates))),
        dates,
    )
    return store


def build_gold_store(spark: SparkSession, data_dir: str) -> SnapshotStore:
    return stored(label_rows(read_silver(spark, data_dir)), GOLD)
