"""Queries for choosing a label definition and monitoring the resulting labels."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators import curves, label_design, label_monitoring
from loanmart.operators.labels import label_rows
from loanmart.queries.inputs import (
    read_definitions,
    read_loan_months,
    read_silver,
    build_silver_store,
)
from loanmart.sources.tables import DEFINITIONS


def bad_rate_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate of completed loans by month on book, across all stored silver snapshots."""
    return curves.compute_bad_rate_curve(
        curves.filter_completed_loans(build_silver_store(spark, data_dir).read())
    )


def bad_rate_before_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate of completed loans in the candidate label months before the final outcome."""
    completed_df = curves.filter_completed_loans(read_silver(spark, data_dir))
    return curves.compute_bad_rate_curve(curves.before_final(completed_df))


def final_installment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed loans at their final installment in stored silver, flagged if bad."""
    return curves.get_final_outcomes(
        curves.filter_completed_loans(build_silver_store(spark, data_dir).read())
    )


def bad_rate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-rate curve of completed loans for each candidate DPD threshold."""
    completed_df = curves.filter_completed_loans(read_silver(spark, data_dir))
    return curves.sweep_dpd_thresholds(completed_df, DEFINITIONS.read(spark, data_dir))


def vintage_bad_rate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad-rate curve for each origination month, by count and by amount."""
    return curves.compute_vintage_curves(read_silver(spark, data_dir))


def time_to_bad_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the share of loans that have not yet gone bad, by loan age in months."""
    return curves.compute_survival_curve(
        read_loan_months(spark, data_dir, needs=["mob"])
    )


def label_capture_by_mob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the bad flag in each earlier month captures completed loans that end up bad."""
    return label_design.compute_capture_by_mob(
        _read_completed_loan_months(spark, data_dir)
    )


def learned_dpd_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the DPD cutoff in each earlier month that best predicts which completed loans end up bad."""
    return label_design.find_best_cutoffs(_read_completed_loan_months(spark, data_dir))


def label_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between label definitions on the same loans."""
    definitions_df = read_definitions(spark, data_dir)
    return label_design.compute_definition_agreement(
        read_silver(spark, data_dir), definitions_df
    )


def ever_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's ever-bad flag through month six with its label in that month."""
    return label_design.compute_ever_bad_labels(read_loan_months(spark, data_dir))


def label_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in the bad label rate."""
    return label_monitoring.compute_bad_rate_trend(
        label_rows(read_silver(spark, data_dir))
    )


def label_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad label rate by start year, tenure and loan size, with all subtotals."""
    return label_monitoring.compute_bad_rate_by_segment(read_silver(spark, data_dir))


def label_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each snapshot's labels took to become final, and how many flipped."""
    return label_monitoring.compute_label_settling_time(read_silver(spark, data_dir))


def label_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the size and tenure of labelled loans against the early baseline."""
    return label_monitoring.compute_population_drift(read_silver(spark, data_dir))


def _read_completed_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.filter_completed_loans(
        read_loan_months(spark, data_dir, needs=["mob", "loan_start_date"])
    )
