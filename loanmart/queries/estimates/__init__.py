"""Approximate queries that are much cheaper than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import estimates
from loanmart.operators.curves import count_bads_by_mob, filter_completed_loans
from loanmart.operators.loan_months import loan_months
from loanmart.policy import CALENDAR
from loanmart.queries.inputs import create_scratch_store, read_silver
from loanmart.sources.snapshots import SKETCHES
from loanmart.sources.tables import LEDGER


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and bad borrower counts per month, quarter and year from stored monthly sketches."""
    sketch_store = create_scratch_store(spark, SKETCHES)
    sketch_store.replace(
        estimates.build_borrower_sketches(read_silver(spark, data_dir)), CALENDAR
    )
    return estimates.estimate_distinct_borrowers(sketch_store.read())


def approx_overdue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the overdue amount by month on book."""
    return estimates.estimate_overdue_quantiles(read_silver(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers who account for at least 1% of the ledger."""
    return estimates.find_heavy_hitter_customers(LEDGER.read(spark, data_dir))


def sampled_bad_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bad-rate curve of completed loans from a 10% sample of loans."""
    sample_df = estimates.sample_loans(read_silver(spark, data_dir))
    completed_df = filter_completed_loans(
        loan_months(sample_df, needs=["mob", "loan_start_date"])
    )
    renames = {"row_count": "sampled_rows", "bad_rate": "bad_rate_estimate"}
    return (
        count_bads_by_mob(completed_df)
        .select("mob", *renames)
        .withColumnsRenamed(renames)
    )
