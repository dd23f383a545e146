"""Anomaly scoring and ranking of loan-months against the rest of the portfolio.

Features measure relationships that hold for nearly all loans regardless of size, such as the
installment relative to the loan amount. A histogram is fitted per feature over the portfolio, and
a loan-month's score is the total surprisal of its feature values, in bits. This is the
histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Ordinary arrears are common and
score low, whereas a misplaced decimal point or swapped columns affect several features at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    median,
    months_between,
    signum,
    try_divide,
    when,
)

from loanmart.models.cases import clamp
from loanmart.operators.loan_months import previous_month_value, loan_window
from loanmart.policy import MONEY_TOLERANCE
from loanmart.sources.scratch import materialize

# Maximum number of log-scale bins on each side of 0, which bounds the model size.
_MAX_BIN = 12
_NOT_APPLICABLE_BIN = _MAX_BIN + 1
_ID_COLUMNS = ("loan_id", "snapshot_date", "customer_id")


def anomaly_features() -> dict[str, Column]:
    """Return missing-value flags and deviations in installments or months; 0 is typical."""
    amount, due, paid, overdue, balance, tenure, mob = (
        col(name).cast("double")
        for name in (
            "loan_amt",
            "due_amt",
            "paid_amt",
            "overdue_amt",
            "balance",
            "tenure",
            "mob",
        )
    )
    # If the loan has no valid amount or tenure, fall back to its median amount due. If that is also
    # missing, use 1 so that deviations are in currency units and any amount stands out.
    contractual_installment = try_divide("usual_amount", "usual_tenure")
    installment = coalesce(contractual_installment, "usual_due", lit(1.0))
    expected_amount = coalesce(
        "usual_amount", col("usual_tenure") * installment, "top_balance"
    )
    expected_tenure = coalesce(
        "usual_tenure", F.round(try_divide(expected_amount, installment))
    )
    scheduled_due = when(mob.between(1, expected_tenure), installment).otherwise(0.0)
    not_yet_due = installment * greatest(expected_tenure - mob, lit(0.0))
    months_since_start = floor(months_between("snapshot_date", "loan_start_date"))
    prev_balance = col("owed_before")
    paid_off = paid >= prev_balance - MONEY_TOLERANCE
    scheduled_balance = when(paid_off, 0.0).otherwise(overdue + not_yet_due)

    def to_installments(value: Column) -> Column:
        return try_divide(value, installment)

    def range_deviation(value: Column, limit: Column) -> Column:
        """Return the signed distance of `value` outside [0, `limit`], in installments."""
        return to_installments(
            greatest(value - limit, lit(0.0)) + least(value, lit(0.0))
        )

    return {
        "terms_missing": contractual_installment.isNull().cast("double"),
        "loan_amt_against_usual": to_installments(amount - col("usual_amount")),
        "tenure_against_usual": tenure - col("usual_tenure"),
        "start_date_missing": isnull("loan_start_date").cast("double"),
        "mob_against_start_date": mob - months_since_start,
        "due_against_schedule": to_installments(due - scheduled_due),
        "paid_beyond_owed": range_deviation(paid, prev_balance),
        "overdue_beyond_billed": range_deviation(
            overdue, expected_amount - not_yet_due
        ),
        "balance_against_schedule": to_installments(balance - scheduled_balance),
        "balance_against_payment": to_installments(balance + paid - prev_balance),
    }


def bin_features(loan_months: DataFrame) -> DataFrame:
    """Return each loan-month's ID columns and the bin index of each feature."""

    def positive_median(name: str) -> Column:
        return median(when(col(name) > 0, col(name))).over(loan_window())

    enriched = loan_months.withColumns(
        {
            "usual_amount": positive_median("loan_amt"),
            "usual_tenure": positive_median("tenure"),
            "usual_due": positive_median("due_amt"),
            "top_balance": F.max(col("balance").cast("double")).over(loan_window()),
            "owed_before": previous_month_value("balance"),
        }
    )
    return enriched.select(
        *_ID_COLUMNS,
        *[_log_scale_bin(v).alias(name) for name, v in anomaly_features().items()],
    )


def fit_surprisal(binned: DataFrame) -> DataFrame:
    """Compute the row count and surprisal (bits, relative to the modal bin) per feature and bin."""
    counts = (
        binned.unpivot([], list(anomaly_features()), "relation", "bin")
        .filter(col("bin") != _NOT_APPLICABLE_BIN)
        .groupBy("relation", "bin")
        .agg(count("*").alias("loan_months"))
    )
    max_count = F.max("loan_months").over(Window.partitionBy("relation"))
    return counts.withColumn("bits", log2(max_count / col("loan_months")))


def rank_anomalies(loan_months: DataFrame, model_path: str) -> DataFrame:
    """Return the `anomaly_score`, `review_rank` and `main_reason` for every loan-month.

    Rank 1 is the most anomalous, and equal scores share a rank. The fitted histograms are written
    to `model_path`, which must not already exist.
    """
    binned = materialize(bin_features(loan_months))
    fit_surprisal(binned).write.parquet(str(model_path))
    surprisal_lookup = {
        name: [0.0] * (_MAX_BIN + _NOT_APPLICABLE_BIN + 1)
        for name in anomaly_features()
    }
    for row in loan_months.sparkSession.read.parquet(str(model_path)).collect():
        surprisal_lookup[row.relation][row.bin + _MAX_BIN] = row.bits
    feature_scores = binned.withColumns(
        {
            name: lit(bits)[col(name) + _MAX_BIN]
            for name, bits in surprisal_lookup.items()
        }
    )
    total_score = sum(map(col, surprisal_lookup))
    max_score = col("worst")
    reason = coalesce(
        *[when(col(name) == max_score, name) for name in surprisal_lookup]
    )
    scored = feature_scores.withColumn("worst", greatest(*surprisal_lookup)).select(
        *_ID_COLUMNS,
        (floor(total_score * 100) / 100).alias("anomaly_score"),
        when(max_score > 0, reason).alias("main_reason"),
    )
    # Scores have two decimal places and stay under 64 bits per feature, so cardinality is low.
    # Ranking the distinct scores and broadcasting them avoids a global sort of all loan-months.
    num_higher = F.sum("count").over(Window.orderBy(desc("anomaly_score"))) - col(
        "count"
    )
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .withColumn("review_rank", num_higher + 1)
    )
    return scored.join(broadcast(ranks), "anomaly_score").select(
        *_ID_COLUMNS, "anomaly_score", "review_rank", "main_reason"
    )


def _log_scale_bin(value: Column) -> Column:
    """Return a signed log2 bin index. Bin 0 covers (-1/8, 1/8), and bin edges double from there."""
    magnitude = clamp(floor(log2(F.abs(value) * 16)), 0, _MAX_BIN)
    return coalesce(
        (signum(value) * magnitude).try_cast("int"), lit(_NOT_APPLICABLE_BIN)
    )
