"""Conditional sum and array expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    when,
)


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows that match `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, in input order. Names must not contain commas."""
    # Unlike `array_compact`, concatenating and splitting supports codegen.
    joined_names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return array_remove(split(joined_names, ","), "")
