"""Queries that apply the correction feed to loan-months and labels."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.operators.labels import label_rows
from loanmart.plans.corrections import (
    merge_corrections,
    store_loan_months,
    upsert_labels,
    write_history,
)
from loanmart.queries.inputs import read_loan_months, read_silver, stored
from loanmart.sources.scratch import scratch_folder
from loanmart.sources.snapshots import GOLD
from loanmart.sources.tables import CORRECTIONS


def silver_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction feed into the stored loan-month table and return the updated table."""
    table = store_loan_months(read_silver(spark, data_dir), scratch_folder(spark))
    merge_corrections(CORRECTIONS.read(spark, data_dir), table)
    return table.read()


def label_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the stored loan-month labels and return the labels that changed."""
    label_store = stored(label_rows(read_loan_months(spark, data_dir)), GOLD)
    return upsert_labels(CORRECTIONS.read(spark, data_dir), label_store)


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of corrected loan-months to a table and read it back."""
    corrections_df = CORRECTIONS.read(spark, data_dir)
    loan_months_df = read_loan_months(spark, data_dir, needs=[])
    return write_history(
        corrections_df, loan_months_df, f"{scratch_folder(spark)}/history"
    )
