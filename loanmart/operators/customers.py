"""Customer-level aggregations of loan data.

The data is skewed: one customer may hold a third of the portfolio. Customer metrics therefore use
aggregations and salted joins, and per-customer windows run only over monthly aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    row_number,
    struct,
    try_divide,
    when,
)

from loanmart.functions.arrears import is_bad
from loanmart.operators.loan_months import loan_window
from loanmart.operators.skew import SALT, compute_salt, with_group_totals
from loanmart.policy import BAD_DPD, STANDARD_LABEL, LabelDefinition

CUSTOMER_MONTH_KEY = ["customer_id", "snapshot_date"]


def compute_monthly_exposure(
    loan_months: DataFrame, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Compute each customer's balance, delinquency and portfolio share per snapshot."""
    exposure = (
        _drop_null_customers(loan_months)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.count("*").alias("loan_count"),
            count_if(is_bad(min_dpd)).alias("bad_loans"),
            F.sum("balance").alias("balance_total"),
            F.sum("overdue_amt").alias("overdue_total"),
            F.max("dpd").alias("max_dpd"),
        )
    )
    # Small enough to broadcast: one row per snapshot date.
    portfolio_totals = (
        _drop_null_customers(loan_months)
        .groupBy("snapshot_date")
        .agg(F.sum("balance").alias("book"))
    )
    return exposure.join(broadcast(portfolio_totals), "snapshot_date").select(
        *exposure.columns, try_divide("balance_total", "book").alias("book_share")
    )


def get_top_overdue_customers(loan_months: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` customers by total overdue amount per snapshot.

    Spark pushes the limit on `place` into each task before shuffling by date, so each window
    partition ranks only the top rows from each task.
    """
    overdue_totals = (
        _drop_null_customers(loan_months)
        .filter(col("overdue_amt") > 0)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("overdue_amt").alias("overdue_total"),
            F.count("*").alias("overdue_loans"),
        )
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("overdue_total"), "customer_id"
    )
    return (
        overdue_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select(
            "snapshot_date", "place", "customer_id", "overdue_total", "overdue_loans"
        )
    )


def find_cross_defaults(loan_months: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Find good loan-months whose customer has a bad loan in the same snapshot."""
    is_bad_loan = is_bad(min_dpd)
    # The minimum of this key is the loan with the highest DPD, with ties broken by lowest loan ID.
    severity_key = struct((-col("dpd")).alias("days_ahead"), "loan_id")
    return (
        with_group_totals(
            _drop_null_customers(loan_months),
            CUSTOMER_MONTH_KEY,
            "loan_id",
            count_if(is_bad_loan).alias("bad_loans"),
            F.min(when(is_bad_loan, severity_key)).alias("worst"),
        )
        .filter(~is_bad_loan & (col("bad_loans") > 0))
        .select(
            "loan_id",
            "snapshot_date",
            "customer_id",
            "balance",
            "bad_loans",
            (-col("worst.days_ahead")).alias("worst_dpd"),
            col("worst.loan_id").alias("worst_loan_id"),
        )
    )


def prior_labels(
    loan_months: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """For each loan, summarize the customer's labels from before the loan's first snapshot."""
    snapshot_date = col("snapshot_date")
    is_label_month = col("mob") == definition.at_mob
    is_bad_label = is_label_month & is_bad(definition.min_dpd)
    salted_months = loan_months.withColumns(
        {
            "is_first": snapshot_date == F.min(snapshot_date).over(loan_window()),
            SALT: compute_salt("loan_id"),
        }
    )
    customer_months = (
        _drop_null_customers(salted_months)
        .filter(is_label_month | col("is_first"))
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            count_if(is_label_month).alias("labels"),
            count_if(is_bad_label).alias("bads"),
            collect_set(when(col("is_first"), col(SALT))).alias("new_loan_salts"),
        )
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy(snapshot_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    label_history = customer_months.withColumns(
        {
            "prior_labels": F.sum("labels").over(prior_window),
            "prior_bads": F.sum("bads").over(prior_window),
            "last_bad_date": F.max(when(col("bads") > 0, snapshot_date)).over(
                prior_window
            ),
        }
    ).filter(col("prior_labels") > 0)
    salted_history = label_history.withColumn(SALT, explode("new_loan_salts"))
    return (
        salted_months.filter("is_first")
        .join(salted_history, [*CUSTOMER_MONTH_KEY, SALT], "left")
        .select(
            "loan_id",
            "customer_id",
            snapshot_date.alias("first_snapshot"),
            "prior_labels",
            "prior_bads",
            "last_bad_date",
        )
        .na.fill(0)
    )


def _drop_null_customers(df: DataFrame) -> DataFrame:
    return df.filter(col("customer_id").isNotNull())
