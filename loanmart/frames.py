"""Helpers for building DataFrames without starting Python workers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays
from pyspark.sql.types import StructType


def quoted_col(df: DataFrame, name: str) -> Column:
    """Return a column by its exact name, which may contain dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def snapshot_date_in(dates: Iterable[date]) -> Column:
    """Build a `snapshot_date IN (...)` predicate from date literals, independent of time zone."""
    date_literals = ", ".join(
        f"DATE '{snapshot_date.isoformat()}'" for snapshot_date in dates
    )
    return F.expr(f"snapshot_date IN ({date_literals})" if date_literals else "false")


def lookup_by_snapshot(values_by_date: Mapping[date, int]) -> Column:
    """Look up the row's `snapshot_date` in `values_by_date`, returning null if it is missing."""
    keys = lit(list(values_by_date)).cast("array<date>")
    values = lit(list(values_by_date.values())).cast("array<bigint>")
    return map_from_arrays(keys, values)[col("snapshot_date")]


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimizer inlines a regular column's expression into every filter and lambda that uses it.
    It does not inline through a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of `schema`."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0, numPartitions=1).select(*columns)


def create_values_df(
    spark: SparkSession, name: str, data_type: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame with one row per literal value."""
    values_array = lit(list(values)).cast(f"array<{data_type}>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(name))


def create_calendar_df(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Create a DataFrame with the given dates in a `snapshot_date` column."""
    return create_values_df(spark, "snapshot_date", "date", dates)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
