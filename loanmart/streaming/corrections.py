"""Maintain the latest correction for each loan-month from an out-of-order change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loanmart.operators.corrections import (
    newest_corrections,
    get_invalid_corrections,
    get_valid_corrections,
)
from loanmart.policy import CALENDAR
from loanmart.schemas import LOAN_MONTH_KEY
from loanmart.streaming.job import StreamJob
from loanmart.streaming.logs import BatchLog, UpsertLog


class CorrectionUpsert(StreamJob):
    """Upserts each micro-batch into a stored table, at a cost proportional to the batch size.

    Deletes are kept as tombstones, so an older upsert cannot restore a deleted row.
    """

    def __init__(
        self, corrections_df: DataFrame, path: str, dates: Sequence[date] = CALENDAR
    ):
        super().__init__(corrections_df, path)
        self.dates = dates
        schema = self._changes(corrections_df).schema
        self.table = UpsertLog(
            self.spark, f"{path}/newest", schema, LOAN_MONTH_KEY, newest_corrections
        )
        self.unusable = BatchLog(
            self.spark,
            f"{path}/unusable",
            get_invalid_corrections(corrections_df, dates).schema,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.unusable.append(get_invalid_corrections(batch_df, self.dates), batch_id)
        self.table.append(newest_corrections(self._changes(batch_df)), batch_id)

    def result(self) -> DataFrame:
        """Return the latest correction for each corrected loan-month."""
        return self.table.read()

    def _changes(self, corrections_df: DataFrame) -> DataFrame:
        value_cols = ("customer_id", "overdue_amt", "mob", "dpd")
        return get_valid_corrections(corrections_df, self.dates).select(
            *LOAN_MONTH_KEY,
            "change_id",
            "changed_at",
            "is_deleted",
            *[when(~col("is_deleted"), col(name)).alias(name) for name in value_cols],
        )
