"""Data quality checks on the ledger and the layers derived from it."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import loan_audits, source_audits
from loanmart.plans.mart import Mart
from loanmart.plans.quarantine import validate_source
from loanmart.plans.reconciliation import reconcile
from loanmart.policy import CALENDAR
from loanmart.queries.inputs import read_bronze, read_loan_months, read_silver
from loanmart.sources.scratch import scratch_folder
from loanmart.sources.tables import LEDGER


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rows with missing keys or values that would be lost in casting."""
    path = f"{scratch_folder(spark)}/screened"
    return validate_source(LEDGER.read(spark, data_dir), path).quarantined


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, zero-filled and distinct values in each declared column."""
    return source_audits.profile_columns(LEDGER.read(spark, data_dir))


def source_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows by disposition and log any mismatch with the stored layers."""
    source = LEDGER.read(spark, data_dir)
    mart = Mart(spark, scratch_folder(spark))
    mart.run(source, CALENDAR)
    return reconcile(source, mart, CALENDAR).fates


def float_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows where 32-bit amounts count other missed installments than exact money would."""
    return source_audits.find_rounding_differences(read_bronze(spark, data_dir))


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans duplicated within a snapshot and report where the duplicates conflict."""
    return loan_audits.find_key_conflicts(read_silver(spark, data_dir))


def label_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loan's label is valid, suspect or missing."""
    return loan_audits.audit_label_coverage(read_silver(spark, data_dir))


def missing_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each loan's history."""
    return loan_audits.find_snapshot_gaps(
        read_loan_months(spark, data_dir, needs=["mob"])
    )


def balance_roll_forward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan-months that do not roll forward from the previous month."""
    loan_months_df = read_loan_months(
        spark, data_dir, needs=["paid_amt", "balance", "mob"]
    )
    return loan_audits.find_roll_forward_breaks(loan_months_df)


def dpd_from_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare days past due in silver with the values derived from each loan's payment history."""
    return loan_audits.compute_dpd_from_payments(
        read_loan_months(spark, data_dir, needs=["paid_amt", "mob"])
    )
