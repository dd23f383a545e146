"""Backfill requests: manually entered date ranges, expanded into the snapshots to process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from loanmart.functions.parsing import parse_date_argument


def expand_requests_to_snapshots(requests_df: DataFrame) -> DataFrame:
    """Expand each request to one row per month start, from its start month through its end date.

    A request that is invalid, or ends before its start month, produces no rows.
    """
    start_month = trunc(parse_date_argument(col("start_date")), "month")
    end_date = parse_date_argument(col("end_date"))
    # Use integer month offsets, because a sequence of dates is computed via timestamps.
    max_offset = months_between(trunc(end_date, "month"), start_month).cast("int")
    offsets = when(max_offset >= 0, sequence(lit(0), max_offset))
    exploded_df = requests_df.select(
        "request_id", start_month.alias("first"), explode(offsets).alias("step")
    )
    return exploded_df.select(
        "request_id", add_months("first", "step").alias("snapshot_date")
    )


def has_valid_dates() -> Column:
    """Return a predicate that both request dates are valid and in year-month-day format."""
    start_date, end_date = (
        parse_date_argument(col(name)) for name in ("start_date", "end_date")
    )
    return start_date.isNotNull() & end_date.isNotNull()


def get_invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests with a missing or malformed date."""
    return requests_df.filter(~has_valid_dates())
