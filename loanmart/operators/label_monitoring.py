"""Label monitoring: bad-rate trends, settling time and population drift."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    lit,
    ln,
    posexplode,
    struct,
    try_divide,
    when,
    year,
)

from loanmart.frames import create_calendar_df
from loanmart.functions.arrears import bad_flag, is_bad
from loanmart.functions.months import month_index
from loanmart.operators.loan_months import get_ranking_columns
from loanmart.policy import CALENDAR, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import LOAN_MONTH_KEY

# Exclusive upper bounds on loan amount for the small and medium bands. All other loans are large.
SMALL_LOAN_UPPER_BOUND = 5_000
MEDIUM_LOAN_UPPER_BOUND = 20_000
# Inclusive lower bounds of the tenure bands: the standard 10 months, up to a year, and longer.
TENURE_BOUNDS = (10, 11, 13)

# Loans labelled before this date form the baseline for measuring drift.
BASELINE_CUTOFF_DATE = date(2023, 7, 1)
# Floor on a band's share of loans, which keeps the stability index finite for empty bands.
_MIN_SHARE = 1e-4


def compute_bad_rate_trend(
    labels: DataFrame, dates: Sequence[date] = CALENDAR
) -> DataFrame:
    """Compute the bad rate per date, with the prior-month, year-ago and rolling 3-month rates."""
    label_counts = labels.groupBy("snapshot_date").agg(
        F.count("*").alias("label_count"),
        count_if(col("label") == 1).alias("bad_count"),
    )
    monthly_counts = create_calendar_df(labels.sparkSession, dates).join(
        label_counts, "snapshot_date", "left"
    )

    def compute_window_rate(start_offset: int, end_offset: int) -> Column:
        # An unpartitioned window is safe here: the calendar has only one row per date.
        window = Window.orderBy(month_index("snapshot_date")).rangeBetween(
            start_offset, end_offset
        )
        return try_divide(
            F.sum("bad_count").over(window), F.sum("label_count").over(window)
        )

    return monthly_counts.na.fill(0).withColumns(
        {
            "bad_rate": try_divide("bad_count", "label_count"),
            "previous_rate": compute_window_rate(-1, -1),
            "year_ago_rate": compute_window_rate(-12, -12),
            "rate_3m": compute_window_rate(-2, 0),
        }
    )


def compute_bad_rate_by_segment(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Compute the bad rate by start year, tenure and loan size, marking subtotals with `all`.

    Rows are pre-aggregated by customer and segment so the cube has fewer rows to expand.
    """
    segments = {
        "start_year": coalesce(year("loan_start_date").cast("string"), lit("unknown")),
        "tenure": col("tenure").cast("string"),
        "size_band": _size_band(),
    }
    return (
        silver.filter(col("mob") == definition.at_mob)
        .withColumns(segments)
        .groupBy(*segments, "customer_id")
        .agg(
            F.count("*").alias("labels"),
            count_if(is_bad(definition.min_dpd)).alias("bads"),
        )
        .cube(*segments)
        .agg(
            F.sum("labels").alias("label_count"),
            F.sum("bads").alias("bad_count"),
            count_distinct("customer_id").alias("customer_count"),
            (F.sum("bads") / F.sum("labels")).alias("bad_rate"),
        )
        .na.fill("all", list(segments))
    )


def compute_label_settling_time(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Report, per snapshot, how long labels took to become final and how many were overturned.

    A label is settled once the highest-precedence row for its loan-month has arrived. It is
    overturned if the first reported version had a different label or none. Use the result to
    decide how long to keep refreshing a snapshot.
    """
    label = when(col("mob") == definition.at_mob, bad_flag(definition.min_dpd)).alias(
        "label"
    )
    received_at, *tiebreakers = get_ranking_columns(["mob"])
    # Invert arrival order so max() picks the earliest row, using the same tiebreakers as the final.
    negated_delay = (
        col("snapshot_date").cast("timestamp_ntz") - col(received_at)
    ).alias("earliness")
    days_to_settle = datediff(col("final.received_at").cast("date"), "snapshot_date")
    label_changed = ~col("first.label").eqNullSafe(col("final.label"))
    return (
        silver.filter(col("loan_id").isNotNull())
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max(struct(negated_delay, *tiebreakers, label)).alias("first"),
            F.max(struct(received_at, *tiebreakers, label)).alias("final"),
        )
        .filter(col("final.label").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("label_count"),
            count_if(days_to_settle <= 0).alias("settled_on_time"),
            count_if(days_to_settle <= 7).alias("settled_in_7_days"),
            count_if(days_to_settle <= 30).alias("settled_in_30_days"),
            F.max(days_to_settle).alias("longest_wait_days"),
            count_if(label_changed).alias("overturned"),
        )
    )


def compute_population_drift(
    silver: DataFrame,
    baseline_cutoff: date = BASELINE_CUTOFF_DATE,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Compute the population stability index (PSI) of labelled loans per snapshot and feature.

    PSI compares each snapshot's distribution with the baseline. Above about 0.1, a change in the
    bad rate may reflect a shift in loan mix rather than worse performance of similar loans.
    """
    feature_bands = {
        "loan_amt": _band_conditions(
            "loan_amt", (SMALL_LOAN_UPPER_BOUND, MEDIUM_LOAN_UPPER_BOUND)
        ),
        "tenure": _band_conditions("tenure", TENURE_BOUNDS),
    }
    count_exprs = [
        array(*map(count_if, bands)).alias(feature)
        for feature, bands in feature_bands.items()
    ]
    band_count = col("labels")
    # This aggregation leaves only a few rows per date, regardless of the number of loans.
    histogram = (
        silver.filter(col("mob") == definition.at_mob)
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("label_count"), *count_exprs)
        .unpivot(
            ["snapshot_date", "label_count"], list(feature_bands), "trait", "by_band"
        )
        .select("*", posexplode("by_band").alias("band", "labels"))
    )

    def sum_baseline(count: Column) -> Column:
        baseline_count = when(col("snapshot_date") < baseline_cutoff, count)
        return F.sum(baseline_count).over(Window.partitionBy("trait", "band"))

    def clip_share(share: Column) -> Column:
        return when(share < _MIN_SHARE, _MIN_SHARE).otherwise(share)

    actual = clip_share(band_count / col("label_count"))
    expected = clip_share(col("baseline_share"))
    return (
        histogram.withColumn(
            "baseline_share",
            sum_baseline(band_count) / sum_baseline(col("label_count")),
        )
        .groupBy("snapshot_date", "trait", "label_count")
        .agg(
            F.sum((actual - expected) * ln(actual / expected)).alias("stability_index")
        )
    )


def _band_conditions(column_name: str, bounds: Sequence[float]) -> list[Column]:
    """Return one condition per band defined by ascending `bounds`. Lower bounds are inclusive."""
    value = col(column_name)
    edges = [-math.inf, *bounds]
    return [
        *[(value >= low) & (value < high) for low, high in pairwise(edges)],
        value >= edges[-1],
    ]


def _size_band() -> Column:
    amount = col("loan_amt")
    small_or_medium = when(amount < SMALL_LOAN_UPPER_BOUND, "small").when(
        amount < MEDIUM_LOAN_UPPER_BOUND, "medium"
    )
    return small_or_medium.otherwise("large")
