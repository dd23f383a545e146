"""Build each layer from its upstream layer.

Each job accepts one or more dates. It reads its input once and writes all dates in a single pass,
overwriting only those snapshots.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.types import DataType

from loanmart.dates import Dates, as_dates
from loanmart.frames import snapshot_date_in
from loanmart.operators.bronze import to_bronze, has_unparseable_arrival
from loanmart.operators.features import WINDOW_MONTHS, compute_borrower_features
from loanmart.operators.labels import label_rows
from loanmart.operators.silver import transform_to_silver
from loanmart.policy import STANDARD_LABEL, LabelDefinition
from loanmart.sources.snapshots import (
    SnapshotManifest,
    SnapshotStore,
    rebalance_by_snapshot,
)

log = logging.getLogger(__name__)

_INVALID_ARRIVAL_FLAG = "_has_unreadable_arrival"
# Each silver row contributes to six snapshot dates, whose aggregates a task holds in memory.
_FEATURE_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BuildReport:
    """Per-snapshot counts of the rows a job read and wrote."""

    store: SnapshotStore
    rows_read: dict[date, int]
    rows_written: dict[date, int]
    undated_rows: int = 0
    unreadable_arrivals: int = 0

    def read_back(self) -> DataFrame:
        """Read the job's output snapshots from storage."""
        return self.store.read(self.rows_written)


def build_bronze(
    source: DataFrame,
    bronze: SnapshotStore,
    dates: Dates,
    attempt: int = 1,
) -> BuildReport:
    """Load the source rows for `dates` into bronze.

    The report counts rows without a parseable snapshot date, and loaded rows whose unparseable
    `received_at` was set to null.
    """
    dates = as_dates(dates)
    if not dates:
        return BuildReport(bronze, {}, {})
    is_undated = isnull("snapshot_date")
    # Keep undated rows until the write stage, where a retry cannot double-count them.
    flagged_df = to_bronze(
        source.withColumn(_INVALID_ARRIVAL_FLAG, has_unparseable_arrival(source))
    )
    observation = Observation()
    bronze_df = rebalance_by_snapshot(
        flagged_df.filter(is_undated | snapshot_date_in(dates))
    ).observe(
        observation,
        count_if(is_undated).alias("undated_rows"),
        count_if(col(_INVALID_ARRIVAL_FLAG) & ~is_undated).alias("unreadable_arrivals"),
    )
    rows_written = bronze.replace(
        bronze_df.drop(_INVALID_ARRIVAL_FLAG), dates, attempt=attempt
    )
    report = BuildReport(bronze, rows_written, rows_written, **observation.get)
    log.info("%d source rows have no readable snapshot date", report.undated_rows)
    if report.unreadable_arrivals:
        log.warning(
            "%d rows have an unreadable received_at", report.unreadable_arrivals
        )
    return report


def build_silver(
    bronze: SnapshotStore,
    silver: SnapshotStore,
    dates: Dates,
    extra_types: Mapping[str, DataType] | None = None,
    attempt: int = 1,
) -> BuildReport:
    """Transform the completed bronze snapshots for `dates` into silver, without a shuffle."""
    input_manifests = bronze.require_finished(as_dates(dates))
    silver_df = transform_to_silver(bronze.scan(input_manifests), extra_types)
    rows_written = silver.replace(
        silver_df, input_manifests, get_silver_lineage(input_manifests), attempt
    )
    return BuildReport(
        silver, _get_input_row_counts(bronze, input_manifests), rows_written
    )


def build_gold(
    silver: SnapshotStore,
    gold: SnapshotStore,
    dates: Dates,
    definition: LabelDefinition = STANDARD_LABEL,
    attempt: int = 1,
) -> BuildReport:
    """Label the completed silver snapshots for `dates`, overwriting any existing labels."""
    input_manifests = silver.require_finished(as_dates(dates))
    labels_df = label_rows(silver.scan(input_manifests), definition)
    rows_written = gold.replace(
        labels_df,
        input_manifests,
        get_gold_lineage(input_manifests, definition),
        attempt,
    )
    return BuildReport(
        gold, _get_input_row_counts(silver, input_manifests), rows_written
    )


def build_features(
    silver: SnapshotStore, features: SnapshotStore, dates: Dates
) -> BuildReport:
    """Rebuild borrower features for `dates` from the silver snapshots in their lookback windows."""
    requested_manifests = silver.require_finished(as_dates(dates))
    if any(day.day != 1 for day in requested_manifests):
        raise ValueError("features are built for first days of months")
    month_indices = {
        12 * day.year + day.month - offset
        for day in requested_manifests
        for offset in range(WINDOW_MONTHS)
    }
    lookback_dates = [
        day
        for day in silver.dates()
        if day.day == 1 and 12 * day.year + day.month in month_indices
    ]
    input_manifests = silver.require_finished(lookback_dates)
    row_count = sum(manifest.row_count for manifest in input_manifests.values())
    num_tasks = max(
        row_count // _FEATURE_ROWS_PER_TASK,
        silver.spark.sparkContext.defaultParallelism,
    )
    features_df = rebalance_by_snapshot(
        compute_borrower_features(
            silver.scan(input_manifests), list(requested_manifests), num_tasks
        )
    )
    return BuildReport(
        features,
        _get_input_row_counts(silver, requested_manifests),
        features.replace(features_df, requested_manifests),
    )


def get_silver_lineage(
    bronze_manifests: Mapping[date, SnapshotManifest],
) -> dict[date, str]:
    """Return the lineage expected of up-to-date silver snapshots, keyed by date."""
    return {
        day: f"bronze {manifest.version}" for day, manifest in bronze_manifests.items()
    }


def get_gold_lineage(
    silver_manifests: Mapping[date, SnapshotManifest], definition: LabelDefinition
) -> dict[date, str]:
    """Return the lineage expected of up-to-date gold snapshots, keyed by date."""
    name = definition.name
    return {
        day: f"silver {manifest.version} as {name}"
        for day, manifest in silver_manifests.items()
    }


def _get_input_row_counts(
    store: SnapshotStore, manifests: Mapping[date, SnapshotManifest]
) -> dict[date, int]:
    for day, manifest in manifests.items():
        log.info("read %d rows from %s", manifest.row_count, store.snapshot_path(day))
    return {day: manifest.row_count for day, manifest in manifests.items()}
