"""Bad-rate curves by month on book, used to choose a label definition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    min_by,
    product,
    trunc,
    try_divide,
    when,
)

from loanmart.functions.aggregates import sum_if
from loanmart.functions.arrears import bad_flag, is_bad
from loanmart.functions.months import calendar_months_between
from loanmart.policy import BAD_DPD, COMPLETED_BEFORE, FINAL_MOB


def filter_completed_loans(
    df: DataFrame, started_before: date = COMPLETED_BEFORE
) -> DataFrame:
    """Filter to loans old enough to have reached maturity, excluding null start dates."""
    return df.filter(col("loan_start_date") < started_before)


def with_dpd_flag(df: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Add `dpd_flag`: 1 for bad rows and 0 otherwise, regardless of month on book."""
    return df.withColumn("dpd_flag", bad_flag(min_dpd))


def get_final_outcomes(
    df: DataFrame, final: int = FINAL_MOB, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Return the final-installment rows, with `dpd_flag` marking the actual bad outcomes."""
    return with_dpd_flag(df.filter(col("installment_num") == final), min_dpd)


def before_final(df: DataFrame, final: int = FINAL_MOB) -> DataFrame:
    """Return the rows before the final installment, when the outcome is not yet known."""
    return df.filter(col("installment_num") < final)


def count_bads_by_mob(df: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute the row count, bad count and bad rate per month on book. Supports streaming input."""
    return df.groupBy("mob").agg(*_bad_rate_aggregates(min_dpd))


def compute_bad_rate_curve(df: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute the bad rate per month on book, sorted by ascending `mob`."""
    return count_bads_by_mob(df, min_dpd).select("mob", "bad_rate").orderBy("mob")


def sweep_dpd_thresholds(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Compute a bad-rate curve per distinct `min_dpd` in `definitions` from a single histogram."""
    thresholds = definitions.agg(collect_set("min_dpd")).scalar()
    histogram = df.groupBy("mob", "dpd").agg(count("*").alias("rows"))
    return (
        histogram.withColumn("min_dpd", explode(thresholds))
        .groupBy("min_dpd", "mob")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(is_bad(col("min_dpd")), "rows").alias("bad_rows"),
        )
        .withColumn("bad_rate", col("bad_rows") / col("row_count"))
    )


def compute_vintage_curves(df: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute bad-rate curves per origination month, by row count and weighted by loan amount."""
    amount_bad_rate = try_divide(sum_if(is_bad(min_dpd), "loan_amt"), F.sum("loan_amt"))
    return (
        df.filter(col("loan_start_date").isNotNull())
        .groupBy(trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(*_bad_rate_aggregates(min_dpd), amount_bad_rate.alias("amount_bad_rate"))
    )


def compute_survival_curve(loan_months: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the time until a loan first goes bad.

    Only loans observed from month 0 are included. Loans that never go bad are censored at their
    last loan-month, so recent and closed loans contribute for as long as they were observed.
    """
    snapshot_date = col("snapshot_date")
    went_bad = col("first_bad").isNotNull()
    loans = loan_months.groupBy("loan_id").agg(
        min_by("mob", snapshot_date).alias("first_mob"),
        F.min(snapshot_date).alias("first_seen"),
        F.max(snapshot_date).alias("last_seen"),
        F.min(when(is_bad(min_dpd), snapshot_date)).alias("first_bad"),
    )
    duration = calendar_months_between(coalesce("first_bad", "last_seen"), "first_seen")
    event_counts = (
        loans.filter(col("first_mob") == 0)
        .groupBy(duration.alias("months_elapsed"))
        .agg(
            count_if(went_bad).alias("went_bad"), count_if(~went_bad).alias("censored")
        )
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar month.
    at_risk = F.sum(col("went_bad") + col("censored"))
    survival = product(1 - col("went_bad") / col("at_risk"))
    return event_counts.select(
        "months_elapsed",
        at_risk.over(Window.orderBy(desc("months_elapsed"))).alias("at_risk"),
        "went_bad",
        "censored",
    ).withColumn("survival", survival.over(Window.orderBy("months_elapsed")))


def _bad_rate_aggregates(min_dpd: int) -> list[Column]:
    row_count = count("*")
    bad_count = count_if(is_bad(min_dpd))
    return [
        row_count.alias("row_count"),
        bad_count.alias("bad_rows"),
        (bad_count / row_count).alias("bad_rate"),
    ]
