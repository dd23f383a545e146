"""Skew-resistant alternatives to window functions.

A window processes a whole group in one task. That is fine for a loan's loan-months, but a single
customer or frequently corrected row may account for a third of a table. These helpers produce the
same results while keeping hot keys distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from loanmart.sources.scratch import materialize

SALT = "salt"
SALT_BITS = 12


def compute_salt(salt_by: str) -> Column:
    """Hash the `salt_by` column into a salt that is deterministic across task retries."""
    # Use a bit shift because Spark treats modulo as nullable. A join would then infer a not-null
    # filter that prevents its two sides from reusing upstream shuffle exchanges.
    return shiftrightunsigned(xxhash64(salt_by), 64 - SALT_BITS).cast("int")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level `aggregates` to every row using a salted join. Keys must not be null.

    The aggregation also collects each group's salts, and its result is replicated once per salt.
    Hot keys are therefore joined across many tasks, a single-row group needs only one copy, and no
    extra pass is required to detect skew.
    """
    salted_df = df.withColumn(SALT, compute_salt(salt_by))
    totals_df = (
        salted_df.groupBy(*keys)
        .agg(*aggregates, collect_set(SALT).alias(SALT))
        .withColumn(SALT, explode(SALT))
    )
    return salted_df.join(totals_df, [*keys, SALT]).drop(SALT)


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and its `previous` and `next` row.

    `previous` and `next` are structs of the `order_by` and `carried` columns. Keys must not be
    null, and `order_by` must be unique within a group.

    Range partitioning distributes the sorted rows evenly, splitting large groups. Windows then run
    within each partition, and only groups that cross a partition boundary need adjusting.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    row_struct = struct(*order_by, *carried)
    cross_partition_window = Window.partitionBy(*keys).orderBy("slice")
    boundaries_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(
            count("*").alias("size"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            *keys,
            "slice",
            (F.sum("size").over(cross_partition_window) - col("size")).alias(
                "rows_before"
            ),
            lag("last").over(cross_partition_window).alias("row_before"),
            lead("first").over(cross_partition_window).alias("row_after"),
        )
        .filter(col("row_before").isNotNull() | col("row_after").isNotNull())
    )
    local_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    # Only a partition's first and last groups can cross a boundary, so the broadcast holds at most
    # two rows per partition.
    return partitioned_df.join(
        broadcast(boundaries_df), [*keys, "slice"], "left"
    ).select(
        *df.columns,
        (coalesce("rows_before", lit(0)) + row_number().over(local_window)).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(local_window), "row_before").alias("previous"),
        coalesce(lead(row_struct).over(local_window), "row_after").alias("next"),
    )
