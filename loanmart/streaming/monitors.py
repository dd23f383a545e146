"""Running aggregates over the ledger stream, published for the keys each micro-batch updates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, struct, when

from loanmart.functions.arrears import is_bad
from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.operators.curves import count_bads_by_mob, filter_completed_loans
from loanmart.operators.silver import transform_to_silver
from loanmart.policy import BAD_DPD, CALENDAR, COMPLETED_BEFORE
from loanmart.streaming.job import LARGE_STATE_SETTINGS, SMALL_STATE_SETTINGS, StreamJob
from loanmart.streaming.logs import UpsertLog


class RunningAggregate(StreamJob):
    """Upserts each micro-batch of a streaming aggregation into a keyed table."""

    output_mode = "update"

    def __init__(self, aggregate_df: DataFrame, path: str, key: str):
        super().__init__(aggregate_df, path)
        self.updates = UpsertLog(
            self.spark, f"{path}/updates", aggregate_df.schema, [key]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updates.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.updates.read()


class BadRateCurve(RunningAggregate):
    """Tracks the bad rate of completed loans by month on book."""

    settings = SMALL_STATE_SETTINGS

    def __init__(
        self,
        ledger_df: DataFrame,
        path: str,
        dates: Sequence[date] = CALENDAR,
        started_before: date = COMPLETED_BEFORE,
        min_dpd: int = BAD_DPD,
    ):
        completed_df = filter_completed_loans(
            transform_to_silver(filter_by_snapshot_dates(to_bronze(ledger_df), dates)),
            started_before,
        )
        super().__init__(count_bads_by_mob(completed_df, min_dpd), path, key="mob")


class LoanStatusMonitor(RunningAggregate):
    """Tracks the latest and worst delinquency status of each loan.

    Every metric is a min or max, so duplicates and arrival order don't affect the result.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, ledger_df: DataFrame, path: str, min_dpd: int = BAD_DPD):
        snapshot_date = col("snapshot_date")
        latest = F.max(struct(snapshot_date, "received_at", "dpd"))
        status_df = (
            transform_to_silver(to_bronze(ledger_df))
            .filter(col("loan_id").isNotNull() & snapshot_date.isNotNull())
            .groupBy("loan_id")
            .agg(
                F.min(snapshot_date).alias("first_snapshot"),
                latest.snapshot_date.alias("last_snapshot"),
                latest.dpd.alias("current_dpd"),
                F.max("dpd").alias("max_dpd"),
                F.min(when(is_bad(min_dpd), snapshot_date)).alias("first_bad_date"),
            )
        )
        super().__init__(status_df, path, key="loan_id")


class ArrivalMonitor(RunningAggregate):
    """Tracks total, late and null-date row counts for each arrival day."""

    settings = SMALL_STATE_SETTINGS

    def __init__(self, ledger_df: DataFrame, path: str):
        lag_days = datediff("arrival_day", "snapshot_date")
        daily_stats_df = (
            to_bronze(ledger_df)
            .withColumn("arrival_day", col("received_at").cast("date"))
            .groupBy("arrival_day")
            .agg(
                count("*").alias("row_count"),
                count_if(col("snapshot_date").isNull()).alias("undated_rows"),
                count_if(lag_days >= 1).alias("late_rows"),
                F.max(lag_days).alias("max_lag_days"),
            )
        )
        super().__init__(daily_stats_df, path, key="arrival_day")
