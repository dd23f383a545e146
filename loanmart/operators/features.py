"""Point-in-time borrower features as of each snapshot date, without look-ahead bias."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from loanmart.frames import snapshot_date_in
from loanmart.functions.arrears import is_bad
from loanmart.functions.months import calendar_months_between
from loanmart.operators.loan_months import PRECEDENCE
from loanmart.schemas import LOAN_MONTH_KEY

# The lookback window covers the snapshot month and the five preceding months.
WINDOW_MONTHS = 6


def compute_borrower_features(
    silver: DataFrame, dates: Sequence[date], num_partitions: int | None = None
) -> DataFrame:
    """Compute features per customer and date from the monthly rows received by the end of that day.

    Rows are pre-aggregated by loan to avoid customer skew. Loans are hash-partitioned into
    `num_partitions` partitions; if omitted, Spark chooses the number.
    """
    customer_id = col("customer_id")
    snapshot_date = col("snapshot_date")
    age = col("age")
    loan_features = (
        _get_point_in_time_months(silver, num_partitions)
        .filter(customer_id.isNotNull() & snapshot_date_in(dates))
        .groupBy(customer_id, snapshot_date, "loan_id")
        .agg(
            F.max("dpd").alias("dpd"),
            F.sum("paid_amt").alias("paid"),
            F.sum("due_amt").alias("due"),
            F.min(age).alias("age"),
            min_by("balance", age).alias("balance"),
        )
    )
    balances_by_age = [
        F.sum(when(age == months, col("balance"))) for months in range(WINDOW_MONTHS)
    ]
    return loan_features.groupBy(customer_id, snapshot_date).agg(
        count("*").alias("loans_6m"),
        count_if(is_bad()).alias("bad_loans_6m"),
        F.max("dpd").alias("max_dpd_6m"),
        try_divide(F.sum("paid"), F.sum("due")).alias("paid_ratio_6m"),
        add_months(snapshot_date, -F.min(age)).alias("last_seen"),
        array(*balances_by_age)[F.min(age)].alias("last_balance"),
    )


def _get_point_in_time_months(
    silver: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Return each loan-month's version as of every `snapshot_date` whose lookback window covers it.

    Later arrivals take precedence, so a version is valid from the first snapshot at which it is
    available until a newer one supersedes it. `age` is the row's age in months at the snapshot.

    Versions are repartitioned by loan before being exploded across dates, so per-loan aggregations
    do not need to shuffle the exploded rows.
    """
    arrival_delay = (
        calendar_months_between(date_sub(to_date("received_at"), 1), "snapshot_date")
        + 1
    )
    input_columns = ["customer_id", "dpd", "paid_amt", "due_amt", "balance"]
    versions = (
        silver.filter(col("loan_id").isNotNull() & (arrival_delay < WINDOW_MONTHS))
        .groupBy(*LOAN_MONTH_KEY, greatest(arrival_delay, lit(0)).alias("delay"))
        .agg(F.max(struct(*PRECEDENCE, "dpd")).alias("winner"))
        .select(*LOAN_MONTH_KEY, "delay", *[f"winner.{name}" for name in input_columns])
    )
    repartitioned = (
        versions.repartition(num_partitions, "loan_id")
        if num_partitions
        else versions.repartition("loan_id")
    )
    version_window = Window.partitionBy(*LOAN_MONTH_KEY).orderBy("delay")
    as_of_date = add_months("snapshot_date", "age").alias("snapshot_date")
    return (
        repartitioned.withColumn(
            "until", lead("delay", 1, WINDOW_MONTHS).over(version_window)
        )
        .select("*", explode(sequence("delay", col("until") - 1)).alias("age"))
        .select("loan_id", *input_columns, "age", as_of_date)
    )
