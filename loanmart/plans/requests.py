"""Process a table of backfill requests in a single mart run."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from loanmart.frames import create_calendar_df
from loanmart.operators.bronze import to_bronze
from loanmart.operators.requests import has_valid_dates, expand_requests_to_snapshots
from loanmart.plans.mart import Mart

log = logging.getLogger(__name__)


def run_backfill_requests(
    requests: DataFrame, source: DataFrame, mart: Mart
) -> DataFrame:
    """Build all requested months and return the status and counts for each request.

    Each month is built once, even if requests overlap. Months absent from both the source and the
    mart report zero rows and get no directory, so a mistyped year triggers no extra builds. `status`
    is `built`, `invalid` if a date cannot be parsed, or `empty` if the range contains no months.
    """
    requested_df = expand_requests_to_snapshots(requests)
    stored_df = create_calendar_df(
        mart.spark, [day for store in mart.stores for day in store.dates()]
    )
    available_df = to_bronze(source).select("snapshot_date").union(stored_df).distinct()
    dates = [
        day
        for (day,) in available_df.join(requested_df, "snapshot_date", "semi").collect()
    ]
    log.info("the requests ask for %d months that hold rows", len(dates))
    mart.run(source, dates)

    counts_df = mart.counts(dates)
    metric_columns = [name for name in counts_df.columns if name != "snapshot_date"]
    totals_df = (
        requested_df.join(counts_df, "snapshot_date", "left")
        .groupBy("request_id")
        .agg(
            count("*").alias("snapshot_count"),
            *[F.sum(name).alias(name) for name in metric_columns]
        )
    )
    status = (
        when(~has_valid_dates(), "invalid")
        .when(col("snapshot_count").isNull(), "empty")
        .otherwise("built")
    )
    return (
        requests.join(totals_df, "request_id", "left")
        .select("request_id", status.alias("status"), "snapshot_count", *metric_columns)
        .na.fill(0)
    )
