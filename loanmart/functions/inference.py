"""Infer the narrowest type that can represent all values in a string column.

Each value's compatible types form a bitmask, so a column's are the bitwise AND of those masks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when, zeroifnull

from loanmart.functions.parsing import PADDING_PATTERN, parse_date

# Ordered narrowest first. String is the fallback, including for columns with no values.
TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}
STRING_TYPE = "string"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = rf"\A{PADDING_PATTERN}(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity){PADDING_PATTERN}\z"


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with `text`, or null if it is null or empty."""
    int_bit, bigint_bit, double_bit, date_bit = TYPE_BITS.values()
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1), int_bit | bigint_bit | double_bit
        )
        .when(bigint_value.isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    non_integer_mask = when(text.rlike(_NUMBER_PATTERN), double_bit).otherwise(0)
    numeric_mask = when(text.rlike(_INTEGER_PATTERN), integer_mask).otherwise(
        non_integer_mask
    )
    date_mask = when(parse_date(text).isNotNull(), date_bit)
    return when(text != "", numeric_mask + date_mask.otherwise(0))


def narrowest_type_name(type_mask: int | None) -> str:
    """Return the name of the narrowest type in `type_mask`, defaulting to string."""
    return next(
        (name for name, bit in TYPE_BITS.items() if bit & (type_mask or 0)), STRING_TYPE
    )


def narrowest_type_col(type_mask: Column) -> Column:
    """Return `narrowest_type_name` as a column expression."""
    return lit([narrowest_type_name(mask) for mask in range(1 << len(TYPE_BITS))])[
        zeroifnull(type_mask)
    ]
