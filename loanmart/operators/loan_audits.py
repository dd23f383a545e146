"""Loan-level data quality checks: duplicate keys, snapshot gaps and reconciliation breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    first,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from loanmart.functions.aggregates import matching_condition_names
from loanmart.functions.arrears import is_bad
from loanmart.functions.months import calendar_months_between
from loanmart.operators.loan_months import (
    cumulative_loan_window,
    ordered_loan_window,
    previous_month_value,
)
from loanmart.policy import BAD_DPD, MONEY_TOLERANCE, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import DECLARED_COLUMNS, LOAN_MONTH_KEY


def find_key_conflicts(silver: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Find loans with multiple rows in a snapshot and list the columns whose values differ."""
    non_key_columns = [name for name in DECLARED_COLUMNS if name not in LOAN_MONTH_KEY]

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    versions = (
        silver.filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY, *non_key_columns, is_bad(min_dpd).alias("bad"))
        .agg(count("*").alias("copies"))
    )
    return (
        versions.groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            matching_condition_names(
                {name: has_conflict(name) for name in non_key_columns}
            ).alias("differing_columns"),
            has_conflict("bad").alias("flag_conflict"),
        )
        .filter(col("row_count") > 1)
    )


def find_snapshot_gaps(
    loan_months: DataFrame, label_mob: int = STANDARD_LABEL.at_mob
) -> DataFrame:
    """Find gaps in each loan's monthly history and flag those that span the label month."""
    previous_row = lag(struct("snapshot_date", "mob")).over(ordered_loan_window())
    months_missing = (
        calendar_months_between("snapshot_date", "previous.snapshot_date") - 1
    )
    mob_before = col("previous.mob")
    mob_after = col("mob")
    return (
        loan_months.withColumn("previous", previous_row)
        .filter(months_missing > 0)
        .select(
            "loan_id",
            add_months("previous.snapshot_date", 1).alias("gap_start"),
            add_months("snapshot_date", -1).alias("gap_end"),
            months_missing.alias("months_missing"),
            mob_before.alias("mob_before"),
            mob_after.alias("mob_after"),
            ((mob_before < label_mob) & (mob_after > label_mob)).alias("skips_label"),
        )
    )


def find_roll_forward_breaks(
    loan_months: DataFrame, tolerance: float = MONEY_TOLERANCE
) -> DataFrame:
    """Find loan-months whose balance, arrears or `mob` do not reconcile with the previous month."""
    due, paid, overdue, balance = (
        col(name).cast("double")
        for name in ("due_amt", "paid_amt", "overdue_amt", "balance")
    )
    expected_balance = col("previous.balance") - paid
    expected_overdue = greatest(lit(0.0), col("previous.overdue_amt") + due - paid)
    differences = (
        loan_months.withColumn(
            "previous", previous_month_value(struct("balance", "overdue_amt", "mob"))
        )
        .filter(col("previous").isNotNull())
        .select(
            *LOAN_MONTH_KEY,
            (balance - expected_balance).alias("balance_gap"),
            (overdue - expected_overdue).alias("overdue_gap"),
            (col("mob").cast("bigint") - col("previous.mob")).alias("mob_step"),
        )
    )
    max_abs_diff = greatest(F.abs("balance_gap"), F.abs("overdue_gap"))
    return differences.filter((max_abs_diff > tolerance) | (col("mob_step") != 1))


def audit_label_coverage(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Report whether each loan's label is reliable, questionable or missing, with the reason."""
    mob = col("mob")
    is_label_month = mob == definition.at_mob
    label_count = count_if(is_label_month)
    bad_count = count_if(is_label_month & is_bad(definition.min_dpd))
    labelled_status = (
        when(bad_count == label_count, "bad")
        .when(bad_count > 0, "conflicting")
        .when(bool_or(is_label_month & (col("overdue_amt") > 0)), "good_but_overdue")
        .otherwise("good")
    )
    unlabelled_status = (
        when(F.max(mob) < definition.at_mob, "not_reached")
        .when(F.min(mob) > definition.at_mob, "already_past")
        .otherwise("skipped")
    )
    return (
        silver.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            label_count.alias("label_rows"),
            bad_count.alias("bad_rows"),
            when(label_count > 0, labelled_status)
            .otherwise(unlabelled_status)
            .alias("status"),
        )
    )


def compute_dpd_from_payments(
    loan_months: DataFrame, tolerance: float = MONEY_TOLERANCE
) -> DataFrame:
    """Recompute days past due from each loan's payment history and compare with the row's `dpd`.

    Payments are applied to the oldest installments first (FIFO). Only loans observed from month 0
    are checked, since the others have incomplete histories.
    """
    snapshot_date = col("snapshot_date")
    dpd = col("dpd")
    running_totals = loan_months.withColumns(
        {
            "first_mob": first("mob").over(cumulative_loan_window()),
            "due_total": F.sum("due_amt").over(cumulative_loan_window()),
            "paid_total": F.sum("paid_amt").over(cumulative_loan_window()),
        }
    ).filter(col("first_mob") == 0)
    due_history = collect_list(struct("snapshot_date", "due_total")).over(
        cumulative_loan_window()
    )
    unpaid_installments = F.filter(
        "dues", lambda due: due.due_total - col("paid_total") > tolerance
    )
    # An installment is past due starting one month before the snapshot where it first appears.
    days_past_due = datediff(snapshot_date, add_months("oldest_unpaid_date", -1))
    return (
        running_totals.withColumn("dues", due_history)
        .withColumn("oldest_unpaid_date", array_min(unpaid_installments.snapshot_date))
        .withColumn("history_dpd", coalesce(days_past_due, lit(0)))
        .select(
            *LOAN_MONTH_KEY,
            "oldest_unpaid_date",
            "history_dpd",
            dpd,
            dpd.eqNullSafe(col("history_dpd")).alias("agrees"),
        )
    )
