"""Customer-level queries on the loan portfolio."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import customers
from loanmart.operators.linkage import group_linked_customers
from loanmart.queries.inputs import read_loan_months
from loanmart.sources.tables import LEDGER


def customer_monthly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exposure and delinquency per snapshot."""
    return customers.compute_monthly_exposure(read_loan_months(spark, data_dir))


def top_overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by overdue amount in each snapshot."""
    return customers.get_top_overdue_customers(read_loan_months(spark, data_dir))


def cross_default_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find good loans whose borrower has another loan that is bad at the same time."""
    return customers.find_cross_defaults(read_loan_months(spark, data_dir))


def customer_prior_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labels of a borrower's prior loans as of each loan's first snapshot."""
    return customers.prior_labels(read_loan_months(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by shared loans, so miskeyed IDs resolve to a single borrower."""
    return group_linked_customers(LEDGER.read(spark, data_dir))
