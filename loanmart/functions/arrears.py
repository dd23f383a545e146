"""Delinquency expressions: missed installments, bad flags and days-past-due buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, col, lit, try_divide, when

from loanmart.policy import BAD_DPD

# Minimum days past due for each bucket, inclusive.
BUCKET_LOWER_BOUNDS = {"current": 0, "1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}
UNKNOWN_BUCKET = "unknown"
BUCKETS = (*BUCKET_LOWER_BOUNDS, UNKNOWN_BUCKET)


def count_missed_installments(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of overdue installments, rounded up, or null if undefined.

    The 32-bit amounts are divided in double precision, so 3.42 / 1.14 is slightly above 3 and
    rounds up to 4. `count_missed_installments_decimal` applies the same rule to exact decimals.
    """
    return ceil(try_divide(overdue_amount, due_amount)).try_cast("int")


def count_missed_installments_decimal(
    overdue_amount: Column, due_amount: Column
) -> Column:
    """Apply the `count_missed_installments` rule to decimal amounts with a scale of 2."""
    # The quotient has a scale of 20, enough to detect any remainder from an 18-digit divisor.
    return ceil(try_divide(overdue_amount, due_amount)).cast("bigint")


def is_bad(min_dpd: int | Column = BAD_DPD, dpd_col: str = "dpd") -> Column:
    """Return whether the row is at least `min_dpd` days past due, or false if DPD is null."""
    return coalesce(col(dpd_col) >= min_dpd, lit(False))


def bad_flag(min_dpd: int | Column = BAD_DPD, dpd_col: str = "dpd") -> Column:
    """Return `is_bad` as a 1/0 flag."""
    return is_bad(min_dpd, dpd_col).cast("int")


def dpd_bucket() -> Column:
    """Return the ageing bucket for the row's days past due."""
    dpd = col("dpd")
    bucket = when(dpd.isNull(), UNKNOWN_BUCKET)
    for name, lower_bound in reversed(BUCKET_LOWER_BOUNDS.items()):
        bucket = bucket.when(dpd >= lower_bound, name)
    return bucket
