"""Parse ledger strings into typed values. Malformed input becomes null and never fails a run.

Padding around dates and numbers is ignored: spaces and lower ASCII control characters, such as
tabs, newlines and the NULs that pad fixed-width fields. Spark's casts trim all of these.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    timestamp_add,
    translate,
    try_to_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, StringType

from loanmart.dates import DATE_ARGUMENT_PATTERN

PADDING_PATTERN = r"[\x00-\x20]*+"

_TIME_WITH_ZONE_PATTERN = r":\d+(\.\d*)?\s*[^\d\s:.]"
# A double preserves 15 significant digits. The pattern matches each excess digit and captures
# the text between it and the previous match (or the start of the string).
_DOUBLE_DIGITS = 15
_EXCESS_DIGIT_PATTERN = (
    rf"(\A{PADDING_PATTERN}[+-]?[0.]*+(?:\.?\d){{{_DOUBLE_DIGITS}}}\.?|\G(?!\A)\.?)\d"
)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that non-ASCII letters cannot case-fold into a known name."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day ledger date, ignoring any time component."""
    return try_to_date(text)


def parse_arrival(text: Column) -> Column:
    """Parse a timestamp as a UTC `timestamp_ntz`, assuming UTC if it has no zone or offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(text.try_cast("timestamp_ltz")), epoch
    )
    return when(text.rlike(_TIME_WITH_ZONE_PATTERN), utc_timestamp).otherwise(
        text.try_cast("timestamp_ntz")
    )


def parse_date_argument(text: Column) -> Column:
    """Parse a date argument strictly as year-month-day, with no surrounding characters."""
    return try_to_date(when(text.rlike(rf"\A{DATE_ARGUMENT_PATTERN}\z"), text))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Integers may be written as `6.0` or `1e1`."""
    match data_type:
        case StringType():
            return empty_as_null(text)
        case DateType():
            return parse_date(text)
        case IntegerType():
            # Zero out excess digits so that a fraction cannot round up to the next integer.
            truncated_text = regexp_replace(text, _EXCESS_DIGIT_PATTERN, r"$1\0")
            normalized_text = when(
                octet_length(text) > _DOUBLE_DIGITS, truncated_text
            ).otherwise(text)
            return normalized_text.try_cast("double").try_cast("int")
        case _:
            return text.try_cast(data_type)


def parse_money(text: Column) -> Column:
    """Parse `text` as a decimal amount, rounded half up to cents."""
    # Parsing as a double validates the input and keeps extreme exponents out of decimal arithmetic.
    magnitude = F.abs(parse_as(text, DoubleType()))
    return (
        when(magnitude < 1e-3, "0")
        .when(magnitude < 1e17, text)
        .try_cast("decimal(18,2)")
    )
