"""Evaluate label definitions by month on book, DPD threshold and pairwise agreement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from loanmart.functions.aggregates import sum_if
from loanmart.functions.arrears import bad_flag, is_bad
from loanmart.operators.loan_months import cumulative_loan_window, loan_window
from loanmart.policy import BAD_DPD, FINAL_MOB, STANDARD_LABEL, LabelDefinition


def compute_capture_by_mob(
    loan_months: DataFrame, final: int = FINAL_MOB, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Measure how well the bad flag predicts the outcome at each month on book before `final`."""
    predicted_bad = is_bad(min_dpd)
    actual_bad = col("ends_bad")
    true_positives = count_if(predicted_bad & actual_bad)
    return (
        _get_pre_outcome_months(loan_months, final, min_dpd)
        .groupBy("mob")
        .agg(
            true_positives.alias("true_bad"),
            count_if(predicted_bad & ~actual_bad).alias("false_bad"),
            count_if(~predicted_bad & actual_bad).alias("missed_bad"),
            count_if(~predicted_bad & ~actual_bad).alias("true_good"),
            try_divide(true_positives, count_if(predicted_bad)).alias("hit_rate"),
            try_divide(true_positives, count_if(actual_bad)).alias("capture_rate"),
        )
    )


def find_best_cutoffs(
    loan_months: DataFrame, final: int = FINAL_MOB, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Find the DPD cutoff that misclassifies the fewest loans at each month on book before `final`.

    Loans are first counted by month on book and DPD. Each positive DPD in that histogram is then
    evaluated with a running sum, whose cost is independent of the number of loans.
    """
    actual_bad = col("ends_bad")
    histogram = (
        _get_pre_outcome_months(loan_months, final, min_dpd)
        .groupBy("mob", "dpd")
        .agg(count_if(actual_bad).alias("bads"), count_if(~actual_bad).alias("goods"))
    )
    bads, goods = col("bads"), col("goods")
    mob_window = Window.partitionBy("mob")
    # Start with all bads as errors. Flagging each DPD value subtracts its bads and adds its goods.
    error_count = F.sum(bads).over(mob_window) + F.sum(goods - bads).over(
        mob_window.orderBy(desc("dpd"))
    )
    candidate = when(col("dpd") > 0, struct("errors", "dpd"))
    baseline_errors_name = f"errors_at_{min_dpd}"
    return (
        histogram.withColumn("errors", error_count)
        .groupBy("mob")
        .agg(
            F.min(candidate).alias("best"),
            F.sum(bads + goods).alias("loan_count"),
            F.sum(when(is_bad(min_dpd), goods).otherwise(bads)).alias(
                baseline_errors_name
            ),
        )
        .filter(col("best").isNotNull())
        .select(
            "mob",
            col("best.dpd").alias("cutoff_dpd"),
            "loan_count",
            col("best.errors").alias("error_count"),
            baseline_errors_name,
        )
    )


def compute_definition_agreement(
    silver: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Compute agreement for each pair from `get_complete_definitions` on the loans both label.

    Labels are collected into an array per loan, and loans are counted by distinct array.
    Definitions are then compared on this small set of patterns rather than on individual loans.
    """
    label_entry = struct("label_def", is_bad(col("min_dpd")))
    is_label_month = col("mob") == col("at_mob")
    pattern_counts = (
        silver.filter(col("loan_id").isNotNull())
        .join(definitions, is_label_month)
        .groupBy("loan_id", "label_def", "min_dpd")
        .agg(F.max("dpd").alias("dpd"))
        .groupBy("loan_id")
        .agg(sort_array(collect_list(label_entry)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(count("*").alias("loans"))
    )
    label_by_definition = map_from_entries("verdicts")
    a_bad, b_bad = col("a_bad"), col("b_bad")
    return (
        pattern_counts.select("*", explode(label_by_definition).alias("def_a", "a_bad"))
        .select("*", explode(label_by_definition).alias("def_b", "b_bad"))
        .filter((col("def_a") < col("def_b")) & a_bad.isNotNull() & b_bad.isNotNull())
        .groupBy("def_a", "def_b")
        .agg(
            sum_if(a_bad & b_bad, "loans").alias("both_bad"),
            sum_if(a_bad & ~b_bad, "loans").alias("only_a_bad"),
            sum_if(~a_bad & b_bad, "loans").alias("only_b_bad"),
            sum_if(~a_bad & ~b_bad, "loans").alias("both_good"),
            (sum_if(a_bad == b_bad, "loans") / F.sum("loans")).alias("agreement"),
        )
    )


def compute_ever_bad_labels(
    loan_months: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return each point-in-time label with a flag for whether the loan was ever bad up to then."""
    bad_date = when(is_bad(definition.min_dpd), col("snapshot_date"))
    cumulative_columns = {
        "first_bad_date": F.min(bad_date).over(cumulative_loan_window()),
        "max_dpd": F.max("dpd").over(cumulative_loan_window()),
        "months_seen": count("*").over(cumulative_loan_window()).cast("int"),
    }
    return (
        loan_months.withColumns(cumulative_columns)
        .filter(col("mob") == definition.at_mob)
        .select(
            "loan_id",
            "snapshot_date",
            "customer_id",
            bad_flag(definition.min_dpd).alias("label"),
            col("first_bad_date").isNotNull().cast("int").alias("ever_label"),
            *cumulative_columns,
        )
    )


def _get_pre_outcome_months(
    loan_months: DataFrame, final: int, min_dpd: int
) -> DataFrame:
    """Return `dpd` and `ends_bad` per loan and `mob` before `final`, for loans with an outcome.

    If a loan has multiple rows for the same month on book, the latest snapshot is used.
    """
    mob = col("mob")
    snapshot_date = col("snapshot_date")
    outcome = max_by(is_bad(min_dpd), when(mob == final, snapshot_date)).over(
        loan_window()
    )
    return (
        loan_months.filter(mob <= final)
        .withColumn("ends_bad", outcome)
        .filter((mob < final) & col("ends_bad").isNotNull())
        .groupBy("loan_id", "mob", "ends_bad")
        .agg(max_by("dpd", snapshot_date).alias("dpd"))
    )
