"""Monthly portfolio-level metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from loanmart.functions.aggregates import sum_if
from loanmart.functions.arrears import dpd_bucket, is_bad
from loanmart.policy import BAD_DPD


def compute_monthly_totals(
    loan_months_df: DataFrame, min_dpd: int = BAD_DPD
) -> DataFrame:
    """Aggregate originations, collections, arrears and the at-risk balance share per snapshot."""
    is_new = col("mob") == 0
    bad_balance = sum_if(is_bad(min_dpd), "balance")
    return loan_months_df.groupBy("snapshot_date").agg(
        count("*").alias("loan_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if(is_new).alias("new_loans"),
        sum_if(is_new, "loan_amt").alias("lent_total"),
        F.sum("due_amt").alias("due_total"),
        F.sum("paid_amt").alias("paid_total"),
        F.sum("overdue_amt").alias("overdue_total"),
        F.sum("balance").alias("balance_total"),
        try_divide(F.sum("paid_amt"), F.sum("due_amt")).alias("collection_rate"),
        try_divide(bad_balance, F.sum("balance")).alias("bad_balance_share"),
    )


def compute_bucket_aging(loan_months_df: DataFrame) -> DataFrame:
    """Aggregate loan counts and amounts by snapshot and days-past-due bucket."""
    bucket_totals_df = loan_months_df.groupBy(
        "snapshot_date", dpd_bucket().alias("bucket")
    ).agg(
        count("*").alias("loan_count"),
        F.sum("balance").alias("balance_total"),
        F.sum("overdue_amt").alias("overdue_total"),
    )
    snapshot_loan_count = F.sum("loan_count").over(Window.partitionBy("snapshot_date"))
    return bucket_totals_df.withColumn(
        "loan_share", col("loan_count") / snapshot_loan_count
    )
