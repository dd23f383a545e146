"""Loan-months: one row per loan and snapshot, with duplicates and restatements resolved.

Deduplicating to loan-months also protects per-loan windows from skew. However many rows a loan has
in the ledger, it has at most one loan-month per snapshot date.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct, when

from loanmart.functions.months import month_index, calendar_months_between
from loanmart.operators.silver import with_arrears
from loanmart.schemas import DECLARED_COLUMNS, DERIVED_TYPES, LOAN_MONTH_KEY

# Deduplication keeps the maximum row per loan and date, comparing these columns in order.
PRECEDENCE = (
    "received_at",
    "overdue_amt",
    "due_amt",
    "paid_amt",
    "balance",
    "loan_amt",
    "installment_num",
    "tenure",
    "loan_start_date",
    "customer_id",
)
_COLUMNS = (*DECLARED_COLUMNS, "received_at", *DERIVED_TYPES, "row_count")


def loan_months(silver: DataFrame, needs: Collection[str] = PRECEDENCE) -> DataFrame:
    """Deduplicate silver to one row per loan and date, with the original count in `row_count`.

    Uses an aggregate so that each task collapses its duplicates before the shuffle.

    The key, the due and overdue amounts and the arrears columns are always returned. `needs` lists
    any other columns the caller requires. Columns with lower precedence than all of those cannot
    affect the result, so they are not scanned, parsed or shuffled.
    """
    ranking_columns = [
        name for name in get_ranking_columns(needs) if name in silver.columns
    ]
    deduplicated_df = (
        silver.filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max(struct(*ranking_columns)).alias("winner"),
            count("*").alias("row_count"),
        )
        .select(*LOAN_MONTH_KEY, "winner.*", "row_count")
    )
    if "installment_num" in ranking_columns:
        deduplicated_df = deduplicated_df.withColumn("mob", col("installment_num"))
    arrears_df = with_arrears(deduplicated_df)
    return arrears_df.select(*[name for name in _COLUMNS if name in arrears_df.columns])


def get_ranking_columns(needs: Collection[str]) -> tuple[str, ...]:
    """Return the shortest prefix of `PRECEDENCE` that covers the arrears inputs and `needs`."""
    required_columns = {
        "due_amt",
        *("installment_num" if name == "mob" else name for name in needs),
    }
    return PRECEDENCE[: max(PRECEDENCE.index(name) for name in required_columns) + 1]


def loan_window() -> WindowSpec:
    """Return a window partitioned by loan."""
    return Window.partitionBy("loan_id")


def ordered_loan_window() -> WindowSpec:
    """Return a per-loan window ordered by month. Range frames are measured in calendar months."""
    return loan_window().orderBy(month_index("snapshot_date"))


def cumulative_loan_window() -> WindowSpec:
    """Return a per-loan window from the first loan-month through the current row."""
    return ordered_loan_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def previous_month_value(value: Column | str) -> Column:
    """Return the loan's `value` for the previous calendar month, or null if it has no such row."""
    is_consecutive = (
        calendar_months_between(
            "snapshot_date", lag("snapshot_date").over(ordered_loan_window())
        )
        == 1
    )
    return when(is_consecutive, lag(value).over(ordered_loan_window()))


def next_month_value(value: Column | str) -> Column:
    """Return the loan's `value` for the next calendar month, or null if it has no such row."""
    is_consecutive = (
        calendar_months_between(
            lead("snapshot_date").over(ordered_loan_window()), "snapshot_date"
        )
        == 1
    )
    return when(is_consecutive, lead(value).over(ordered_loan_window()))
