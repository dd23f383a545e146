"""Validate and load ledger extracts delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType

from loanmart.operators.deliveries import infer_column_types, build_validation_report
from loanmart.plans.deliveries import load_into_bronze, load_into_silver
from loanmart.policy import CALENDAR
from loanmart.queries.inputs import create_scratch_store
from loanmart.sources.snapshots import BRONZE, SILVER
from loanmart.sources.tables import DELIVERIES

# Types for the undeclared columns present in some extracts.
EXTRA_TYPES = {"branch": StringType(), "late_fee": DoubleType()}


def csv_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file against the declared schema."""
    return build_validation_report(DELIVERIES.read(spark, data_dir))


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted file to reveal schema drift."""
    return infer_column_types(DELIVERIES.read(spark, data_dir))


def csv_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted files into monthly bronze snapshots and read them back."""
    files_df = DELIVERIES.read(spark, data_dir)
    return load_into_bronze(
        files_df, create_scratch_store(spark, BRONZE), CALENDAR
    ).loaded.read_back()


def csv_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted files, including extra columns, into one silver table and read it back."""
    files_df = DELIVERIES.read(spark, data_dir)
    silver = create_scratch_store(spark, SILVER)
    return load_into_silver(files_df, silver, CALENDAR, EXTRA_TYPES).loaded.read_back()
