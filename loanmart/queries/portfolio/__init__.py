"""Queries on portfolio and loan-level performance over time."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import behaviour, portfolio, roll_rates
from loanmart.queries.inputs import read_loan_months
from loanmart.schemas import LOAN_MONTH_KEY


def portfolio_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of lending, collections, arrears and balance at risk."""
    return portfolio.compute_monthly_totals(read_loan_months(spark, data_dir))


def dpd_bucket_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan counts and amounts per days-past-due (DPD) bucket and snapshot."""
    return portfolio.compute_bucket_aging(
        read_loan_months(spark, data_dir, needs=["balance"])
    )


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month roll rates between DPD buckets."""
    return roll_rates.compute_roll_rates(
        read_loan_months(spark, data_dir, needs=["balance"])
    )


def bucket_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest DPD bucket mix twelve months ahead using the observed roll rates."""
    return roll_rates.project_bucket_mix(read_loan_months(spark, data_dir, needs=[]))


def eventual_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active loan's probability of ever reaching 90 DPD and its balance at risk."""
    loan_months = read_loan_months(spark, data_dir, needs=["balance", "tenure"])
    return roll_rates.compute_default_probabilities(loan_months)


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's continuous arrears spells and their outcomes."""
    return behaviour.find_arrears_spells(read_loan_months(spark, data_dir, needs=[]))


def loan_trailing_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's trailing repayment behaviour as of every snapshot."""
    loan_months = behaviour.with_trailing_behaviour(
        read_loan_months(spark, data_dir, needs=["paid_amt"])
    )
    return loan_months.select(*LOAN_MONTH_KEY, *behaviour.TRAILING_COLUMNS)
