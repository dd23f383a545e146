"""Data quality audits of the raw ledger: data lost in type casting, and row reconciliation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, isnan, lit, when
from pyspark.sql.types import DataType, DateType, FloatType, IntegerType

from loanmart.frames import create_values_df, snapshot_date_in
from loanmart.functions.aggregates import matching_condition_names, sum_if
from loanmart.functions.arrears import count_missed_installments_decimal, is_bad
from loanmart.functions.months import subtract_months
from loanmart.functions.parsing import parse_as, parse_money
from loanmart.operators.bronze import to_bronze, normalize_source
from loanmart.operators.silver import transform_to_silver
from loanmart.policy import CALENDAR, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import DECLARED_COLUMNS, DECLARED_TYPES, LOAN_MONTH_KEY

GOLD_DISPOSITIONS = ("label_bad", "label_good")
SILVER_DISPOSITIONS = ("silver_only", *GOLD_DISPOSITIONS)
DISPOSITIONS = ("no_date", "out_of_range", "off_calendar", *SILVER_DISPOSITIONS)


def with_faulty_columns(source: DataFrame) -> DataFrame:
    """Add `faulty_columns`, listing null key columns and columns with unparseable values."""
    invalid_conditions = {}
    for name, data_type in DECLARED_TYPES.items():
        parses_to_null = parse_as(col(name), data_type).isNull()
        invalid_conditions[name] = (
            parses_to_null
            if name in LOAN_MONTH_KEY
            else col(name).isNotNull() & parses_to_null
        )
    return normalize_source(source).withColumn(
        "faulty_columns", matching_condition_names(invalid_conditions)
    )


def profile_columns(source: DataFrame) -> DataFrame:
    """Count the missing, unparseable, NaN and zero-filled values in each declared column.

    Values are grouped by their raw text first, so each distinct string is parsed only once.
    """
    text = col("text")

    def has_declared_type(*types: DataType) -> Column:
        return col("column_name").isin(
            [n for n, t in DECLARED_TYPES.items() if t in types]
        )

    is_unparseable = lit(False)
    for data_type in (DateType(), IntegerType(), FloatType()):
        is_unparseable |= (
            has_declared_type(data_type) & parse_as(text, data_type).isNull()
        )
    issue_type = (
        when(text.isNull(), "missing")
        .when(is_unparseable, "unreadable")
        .when(
            has_declared_type(FloatType()) & isnan(parse_as(text, FloatType())), "nan"
        )
    )
    is_zero_filled = (
        has_declared_type(IntegerType(), FloatType()) & col("flaw").isNotNull()
    )
    profile_df = (
        normalize_source(source)
        .unpivot([], list(DECLARED_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"))
        .withColumn("flaw", issue_type)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(col("flaw") == "missing", "rows").alias("missing_count"),
            sum_if(col("flaw") == "unreadable", "rows").alias("unreadable_count"),
            sum_if(col("flaw") == "nan", "rows").alias("nan_count"),
            sum_if(is_zero_filled, "rows").alias("zero_filled_count"),
            count(text).alias("distinct_count"),
        )
    )
    return _fill_missing_counts(profile_df, "column_name", DECLARED_COLUMNS)


def count_rows_by_disposition(
    source: DataFrame,
    dates: Sequence[date] = CALENDAR,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Count source rows and loans by exclusion reason, or by the layer and label they reach."""
    snapshot_date = col("snapshot_date")
    in_range = snapshot_date.between(min(dates), max(dates)) if dates else lit(False)
    disposition = (
        when(snapshot_date.isNull(), "no_date")
        .when(~in_range, "out_of_range")
        .when(~snapshot_date_in(dates), "off_calendar")
        .when(col("mob") != definition.at_mob, "silver_only")
        .when(is_bad(definition.min_dpd), "label_bad")
        .otherwise("label_good")
    )
    counts_df = (
        transform_to_silver(to_bronze(source))
        .groupBy(disposition.alias("fate"))
        .agg(
            count("*").alias("row_count"), count_distinct("loan_id").alias("loan_count")
        )
    )
    return _fill_missing_counts(counts_df, "fate", DISPOSITIONS)


def find_rounding_differences(bronze: DataFrame) -> DataFrame:
    """The rows whose missed installments differ between 32-bit amounts and exact money."""
    due = col("exact_due")
    overdue = col("exact_overdue")
    snapshot_date = col("snapshot_date")
    decimal_df = bronze.withColumns(
        {
            "exact_due": parse_money(col("due_amt")),
            "exact_overdue": parse_money(col("overdue_amt")),
        }
    )
    return (
        transform_to_silver(decimal_df)
        .filter((overdue > 0) & (due > 0))
        .withColumn("exact_missed", count_missed_installments_decimal(overdue, due))
        .filter(col("installments_missed") != col("exact_missed"))
        .select(
            "loan_id",
            "snapshot_date",
            "mob",
            "exact_due",
            "exact_overdue",
            "installments_missed",
            "exact_missed",
            "dpd",
            datediff(
                snapshot_date, subtract_months(snapshot_date, col("exact_missed"))
            ).alias("exact_dpd"),
        )
    )


def _fill_missing_counts(
    counts_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Add a row of zeros for each key in `values` that is missing from `counts_df`."""
    all_keys_df = create_values_df(counts_df.sparkSession, key, "string", values)
    return all_keys_df.join(counts_df, key, "left").na.fill(0)
