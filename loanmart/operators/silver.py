"""Silver: typed rows with month on book, missed installments and days past due."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when
from pyspark.sql.types import DataType

from loanmart.frames import quoted_col
from loanmart.functions.arrears import count_missed_installments
from loanmart.functions.months import subtract_months
from loanmart.functions.parsing import parse_as
from loanmart.schemas import BRONZE_SCHEMA, DECLARED_TYPES, require_columns


def cast_to_declared_types(
    bronze: DataFrame, extra_types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Cast bronze columns to their declared types. Unparseable values become null.

    Nulls are not filled. Undeclared columns are left unchanged unless listed in `extra_types`.
    """
    require_columns(bronze.schema, BRONZE_SCHEMA, "bronze")
    target_types = {**(extra_types or {}), **DECLARED_TYPES}
    return bronze.withColumns(
        {
            field.name: parse_as(
                quoted_col(bronze, field.name), target_types[field.name]
            )
            for field in bronze.schema
            if field.name in target_types and field.dataType != target_types[field.name]
        }
    )


def with_arrears(df: DataFrame) -> DataFrame:
    """Add `installments_missed`, `first_missed_date` and `dpd`, derived from each row's amounts.

    `dpd` is in calendar days, so one missed installment is 28 to 31 days. It is null when an amount
    is overdue but missed installments cannot be counted, for example when nothing was due.
    """
    snapshot_date = col("snapshot_date")
    overdue = col("overdue_amt")
    missed_installments = coalesce(
        count_missed_installments(overdue, col("due_amt")), lit(0)
    )
    days_past_due = when(
        overdue > 0, datediff(snapshot_date, "first_missed_date")
    ).otherwise(0)
    return (
        df.withColumn("installments_missed", missed_installments)
        .withColumn(
            "first_missed_date",
            subtract_months(snapshot_date, col("installments_missed")),
        )
        .withColumn("dpd", days_past_due)
    )


def transform_to_silver(
    bronze: DataFrame, extra_types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Cast bronze columns, fill numeric nulls and NaNs with 0, and add `mob` and arrears.

    Returns one row per bronze row. Like a null amount, a zero-filled amount yields no missed
    installments.
    """
    filled_df = cast_to_declared_types(bronze, extra_types).na.fill(0)
    return with_arrears(filled_df.withColumn("mob", col("installment_num")))
