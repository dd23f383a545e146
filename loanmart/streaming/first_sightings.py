"""Streaming jobs that emit each record exactly once, in the micro-batch where it first appears.

`dropDuplicates` and stream-stream joins shuffle all duplicates of a row to one task, and joins
also multiply them. These jobs use an aggregation instead, which deduplicates before the shuffle.
The state holds the minimum and maximum batch timestamp for each key. Spark fixes that timestamp
per batch and reuses it on replay, so a key is new if and only if both equal the current batch's.
Timestamps only serve to identify batches, so it is safe for the clock to move backwards.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    current_timestamp,
    posexplode,
    when,
)

from loanmart.functions.arrears import bad_flag
from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.operators.silver import transform_to_silver
from loanmart.policy import CALENDAR, FINAL_MOB, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import DECLARED_COLUMNS, LOAN_MONTH_KEY
from loanmart.streaming.job import LARGE_STATE_SETTINGS, StreamJob
from loanmart.streaming.logs import BatchLog

# This much on-disk ledger data expands to a few hundred MB when every row is a state key.
_BYTES_PER_STATE_TASK = 8 << 20


class FirstSeenJob(StreamJob):
    """Appends the output of a streaming aggregation already filtered to first-seen rows."""

    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, new_rows_df: DataFrame, path: str):
        super().__init__(new_rows_df, path)
        self.found = BatchLog(self.spark, f"{path}/rows", new_rows_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.found.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.found.read()


class LedgerDeduplicator(FirstSeenJob):
    """Deduplicates ledger rows that have a snapshot date, no matter how late duplicates arrive.

    Rows are duplicates if they have the same date and the same text in all other declared columns.
    """

    def __init__(self, ledger_df: DataFrame, path: str):
        new_rows_df = (
            _with_batch_time(
                to_bronze(ledger_df).filter(col("snapshot_date").isNotNull())
            )
            .groupBy(*DECLARED_COLUMNS)
            .agg(_is_new(col("batch_time")).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        super().__init__(new_rows_df, path)

    @staticmethod
    def batch_bytes(spark: SparkSession) -> int:
        """Return a batch size, in on-disk bytes, at which each task's partition fits in memory."""
        return (
            int(spark.conf.get("spark.sql.shuffle.partitions")) * _BYTES_PER_STATE_TASK
        )


class OutcomeMatcher(FirstSeenJob):
    """Matches each label to its loan's outcome at the final installment, once both have arrived.

    Both sides are keyed by loan and label date. If rows conflict, each distinct combination of
    label and outcome is emitted once.
    """

    def __init__(
        self,
        ledger_df: DataFrame,
        path: str,
        dates: Sequence[date] = CALENDAR,
        definition: LabelDefinition = STANDARD_LABEL,
        final: int = FINAL_MOB,
    ):
        mob = col("mob")
        months_to_outcome = final - definition.at_mob

        def is_new_by_flag(at_mob: int) -> Column:
            """Return whether each flag value (0, 1) is new in this batch, or null if unseen."""
            flag = when(mob == at_mob, bad_flag(definition.min_dpd))
            return array(*[_is_new(when(flag == n, col("batch_time"))) for n in (0, 1)])

        flags_df = (
            _with_batch_time(
                transform_to_silver(
                    filter_by_snapshot_dates(to_bronze(ledger_df), dates)
                )
            )
            .filter(col("loan_id").isNotNull() & mob.isin(definition.at_mob, final))
            .withColumn(
                "snapshot_date", add_months("snapshot_date", definition.at_mob - mob)
            )
            .groupBy(*LOAN_MONTH_KEY)
            .agg(
                is_new_by_flag(definition.at_mob).alias("labels"),
                is_new_by_flag(final).alias("outcomes"),
            )
        )
        is_new_label = col("new_label")
        is_new_outcome = col("new_outcome")
        new_matches_df = (
            flags_df.select("*", posexplode("labels").alias("label", "new_label"))
            .select("*", posexplode("outcomes").alias("outcome", "new_outcome"))
            .filter(is_new_label.isNotNull() & is_new_outcome.isNotNull())
            .filter(is_new_label | is_new_outcome)
            .select(*LOAN_MONTH_KEY, "label", "outcome")
            .withColumn("outcome_date", add_months("snapshot_date", months_to_outcome))
        )
        super().__init__(new_matches_df, path)


def _with_batch_time(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_time", current_timestamp())


def _is_new(batch_time: Column) -> Column:
    now = current_timestamp()
    return (F.min(batch_time) == now) & (F.max(batch_time) == now)
