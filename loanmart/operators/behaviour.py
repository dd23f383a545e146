"""Loan repayment behaviour over time: arrears spells and trailing-window features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, try_divide, when

from loanmart.functions.arrears import is_bad
from loanmart.functions.months import calendar_months_between
from loanmart.operators.loan_months import (
    cumulative_loan_window,
    ordered_loan_window,
    next_month_value,
    previous_month_value,
)
from loanmart.policy import BAD_DPD, LATEST_SNAPSHOT

TRAILING_COLUMNS = (
    "months_seen_3m",
    "short_payments_3m",
    "paid_ratio_3m",
    "max_dpd_3m",
    "months_since_bad",
)


def find_arrears_spells(
    loan_months: DataFrame, latest: date = LATEST_SNAPSHOT
) -> DataFrame:
    """Return one row per arrears spell (consecutive overdue months), including how it ended.

    A spell is `cured` if the loan has a record in the following month, `open` if it lasts to the
    latest snapshot, and `absent` otherwise.
    """
    is_overdue = col("overdue_amt") > 0
    flagged = loan_months.withColumns(
        {
            "starts_spell": is_overdue
            & ~previous_month_value(is_overdue).eqNullSafe(True),
            "seen_next": next_month_value("snapshot_date").isNotNull(),
        }
    )
    end_status = (
        when(bool_and("seen_next"), "cured")
        .when(F.max("snapshot_date") == latest, "open")
        .otherwise("absent")
    )
    return (
        flagged.filter(is_overdue)
        .withColumn(
            "spell_no",
            count_if("starts_spell").over(cumulative_loan_window()).cast("int"),
        )
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min("snapshot_date").alias("spell_start"),
            F.max("snapshot_date").alias("spell_end"),
            count("*").cast("int").alias("month_count"),
            F.max("overdue_amt").alias("max_overdue"),
            F.max("dpd").alias("max_dpd"),
            end_status.alias("ending"),
        )
        .select(
            "loan_id",
            "spell_start",
            "spell_end",
            "spell_no",
            "month_count",
            "max_overdue",
            "max_dpd",
            "ending",
        )
    )


def with_trailing_behaviour(
    loan_months: DataFrame, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Add `TRAILING_COLUMNS`: rolling three-calendar-month metrics and months since last bad.

    The columns are point-in-time correct (no later rows are used), so they are safe as features.
    """
    window_3m = ordered_loan_window().rangeBetween(-2, Window.currentRow)
    paid, due = col("paid_amt"), col("due_amt")
    last_bad_date = F.max(when(is_bad(min_dpd), col("snapshot_date"))).over(
        cumulative_loan_window()
    )
    return loan_months.withColumns(
        {
            "months_seen_3m": count("*").over(window_3m).cast("int"),
            "short_payments_3m": count_if(paid < due).over(window_3m).cast("int"),
            "paid_ratio_3m": try_divide(
                F.sum(paid).over(window_3m), F.sum(due).over(window_3m)
            ),
            "max_dpd_3m": F.max("dpd").over(window_3m),
            "months_since_bad": calendar_months_between("snapshot_date", last_bad_date),
        }
    )
