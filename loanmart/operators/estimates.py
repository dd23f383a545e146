"""Approximate metrics with known error bounds, using sketches and samples to avoid full shuffles."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from loanmart.functions.arrears import is_bad
from loanmart.policy import BAD_DPD

GRAINS = ("month", "quarter", "year")
PERCENTILES = (25, 50, 75, 90, 99)

# A HyperLogLog sketch of 2^15 registers has a standard error of 0.6%.
_HLL_BITS = 15
# The quantile rank error is at most 1 / accuracy, or 0.05 percentage points.
_QUANTILE_ACCURACY = 2_000
_SAMPLE_BUCKETS = 1_000_000
_MERGE_GROUPS = 256


def build_borrower_sketches(silver: DataFrame, min_dpd: int = BAD_DPD) -> DataFrame:
    """Build HyperLogLog sketches of all customers and of bad customers for each snapshot."""
    customer_id = col("customer_id")
    sketch_inputs = {
        "customers": customer_id,
        "bad_customers": when(is_bad(min_dpd), customer_id),
    }
    return (
        silver.filter(customer_id.isNotNull())
        .groupBy("snapshot_date", _merge_group())
        .agg(
            *[
                hll_sketch_agg(ids, _HLL_BITS).alias(name)
                for name, ids in sketch_inputs.items()
            ]
        )
        .groupBy("snapshot_date")
        .agg(*[hll_union_agg(name).alias(name) for name in sketch_inputs])
    )


def estimate_distinct_borrowers(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Estimate distinct customers and bad customers per period from `build_borrower_sketches`."""
    period_start = call_function("trunc", col("snapshot_date"), col("grain"))
    return (
        sketches.withColumn("grain", explode(lit(list(grains))))
        .groupBy("grain", period_start.alias("period_start"))
        .agg(
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
            hll_sketch_estimate(hll_union_agg("bad_customers")).alias(
                "bad_customers_estimate"
            ),
        )
    )


def estimate_overdue_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the positive overdue amounts per month on book."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("overdue_amt", fractions, _QUANTILE_ACCURACY)
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        silver.filter(col("overdue_amt") > 0)
        .groupBy("mob")
        .agg(count("*").alias("row_count"), quantiles.alias("amounts"))
        .select("*", explode(amount_by_percentile).alias("pct", "overdue_estimate"))
        .select("mob", "pct", "row_count", "overdue_estimate")
    )


def find_heavy_hitter_customers(
    source: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all customers with at least `min_share` of the rows, and none below half that share.

    Uses a single-pass frequent-items sketch with a count error below `min_share / 20` of all rows.
    """
    max_items_tracked = lit(ceil(100 / min_share))
    top_k = lit(ceil(2 / min_share))
    customer_id = col("customer_id")
    sketch = col("sketch")
    total_rows = col("total_rows")
    partial_sketches = (
        source.filter(customer_id != "")
        .groupBy(_merge_group())
        .agg(
            call_function(
                "approx_top_k_accumulate", customer_id, max_items_tracked
            ).alias("sketch"),
            count("*").alias("total_rows"),
        )
    )
    # Group by a constant: without a grouping key, a task with no sketches to merge fails.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
            "sketch"
        ),
        F.sum(total_rows).alias("total_rows"),
    )
    return (
        merged_sketch.select(
            inline(call_function("approx_top_k_estimate", sketch, top_k)), total_rows
        )
        .toDF("customer_id", "rows_estimate", "total_rows")
        .filter(col("rows_estimate") >= 0.75 * min_share * total_rows)
    )


def sample_loans(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample loans deterministically by hashing `loan_id`, keeping all rows of each sampled loan."""
    bucket = pmod(xxhash64(lit(seed), "loan_id"), lit(_SAMPLE_BUCKETS))
    return df.filter(bucket < fraction * _SAMPLE_BUCKETS)


def _merge_group() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges every sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
