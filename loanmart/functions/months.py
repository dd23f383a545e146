"""Calendar-month arithmetic on date columns."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, month, when, year

# Dates are stored as 32-bit day counts, which overflow slightly beyond this many months.
_MONTHS_IN_DATE_RANGE = 70_000_000


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Count calendar months from `start_date` to `end_date`, ignoring the day of the month."""
    return month_index(end_date) - month_index(start_date)


def subtract_months(date_col: Column, months: Column) -> Column:
    """Subtract `months` from a date, clamping to the last day of a shorter month.

    Returns null unless `months` is positive and within the supported range.
    """
    in_range = (months > 0) & (months <= _MONTHS_IN_DATE_RANGE)
    return when(in_range, add_months(date_col, -months.cast("int")))
