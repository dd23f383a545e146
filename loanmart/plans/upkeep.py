"""In-place snapshot maintenance: compact small files and purge former borrowers.

Unlike a build, a rewrite has no source to recover from. New rows are therefore written to a staging
directory first, and a commit marker is written once staging is complete. Only then are the
snapshots replaced, and a run that finds a pending marker finishes that rewrite first. A run deletes
only its own staging directories, and logs a warning for any others.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from loanmart.dates import DateLike, as_date
from loanmart.frames import (
    create_calendar_df,
    snapshot_date_in,
    lookup_by_snapshot,
    union_by_name,
)
from loanmart.plans.mart import Mart, compute_fingerprints
from loanmart.session import with_settings
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import discard, materialize
from loanmart.sources.snapshots import (
    SnapshotManifest,
    SnapshotStore,
    rebalance_by_snapshot,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
_MARKER_FILE = "_rewrite.json"
# Write one file per task: keep unioned partitions separate and skip the sort by snapshot date.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def compact(store: SnapshotStore, file_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Compact fragmented snapshots into files of about `file_bytes`, and return their dates.

    A snapshot is fragmented if its file count exceeds one plus one per `file_bytes / 2` of data.
    Its rows, schema and manifest are preserved, so downstream snapshots do not become stale.
    """

    def find_fragmented(dates: Iterable[date]) -> list[date]:
        max_files = {day: 1 + 2 * store.byte_count(day) / file_bytes for day in dates}
        return [
            day
            for day, limit in max_files.items()
            if len(store.file_names(day)) > limit
        ]

    def coalesce_snapshots(df: DataFrame) -> DataFrame:
        file_counts = {
            day: max(store.byte_count(day) // file_bytes, 1) for day in pending_dates
        }
        snapshots = [
            df.filter(snapshot_date_in([day])).coalesce(count)
            for day, count in file_counts.items()
        ]
        return with_settings(union_by_name(snapshots), _FILE_PER_TASK_SETTINGS)

    _resume_rewrite(store)
    fragmented_dates = pending_dates = find_fragmented(store.dates())
    # Compacted files compress better, so they may be small enough to need another pass.
    while pending_dates:
        _rewrite(store, pending_dates, coalesce_snapshots, same_rows=True)
        pending_dates = find_fragmented(pending_dates)
    return fragmented_dates


def compact_mart(mart: Mart, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact all three layers and return row and file statistics for each non-empty snapshot."""

    def get_file_counts(store: SnapshotStore) -> dict[date, int]:
        return {day: len(store.file_names(day)) for day in store.dates()}

    def compact_layer(store: SnapshotStore) -> DataFrame:
        files_before = get_file_counts(store)
        log.info(
            "%s: %d snapshots compacted",
            store.layer.name,
            len(compact(store, file_bytes)),
        )
        file_stats = {
            "files_before": files_before,
            "files_after": get_file_counts(store),
            "byte_count": {day: store.byte_count(day) for day in files_before},
        }
        return (
            store.read()
            .groupBy(lit(store.layer.name).alias("layer"), "snapshot_date")
            .agg(
                F.count("*").alias("row_count"),
                count_distinct("loan_id").alias("loan_count"),
            )
            .withColumns(
                {
                    name: lookup_by_snapshot(values)
                    for name, values in file_stats.items()
                }
            )
        )

    return union_by_name([compact_layer(store) for store in mart.stores])


def purge_customers(mart: Mart, cutoff: DateLike) -> DataFrame:
    """Delete customers from all stores if their latest silver row is dated before `cutoff`.

    Rewrites only the affected snapshots and returns deletion statistics per snapshot. Silver is
    purged last so that a rerun after an interruption can still identify the expired customers.
    """
    stores = (mart.features, mart.gold, mart.bronze, mart.silver)
    for store in stores:
        _resume_rewrite(store)
    expired_df = materialize(
        mart.silver.read()
        .groupBy("customer_id")
        .agg(F.max("snapshot_date").alias("last_seen"))
        .filter(col("last_seen") < as_date(cutoff))
        .select("customer_id")
    )

    def drop_expired(df: DataFrame) -> DataFrame:
        is_expired = df["customer_id"] == expired_df["customer_id"]
        return rebalance_by_snapshot(df.join(expired_df, is_expired, "anti"))

    def get_row_counts(store: SnapshotStore) -> dict[date, int]:
        return {
            day: manifest.row_count
            for day, manifest in store.receipts(store.dates()).items()
        }

    def purge_layer(store: SnapshotStore) -> DataFrame:
        expired_by_snapshot = (
            store.read()
            .join(expired_df, "customer_id", "semi")
            .groupBy("snapshot_date")
        )
        rows_before = get_row_counts(store)
        expired_counts = dict(
            expired_by_snapshot.agg(count_distinct("customer_id")).collect()
        )
        _rewrite(store, expired_counts, drop_expired, same_rows=False)
        return create_calendar_df(mart.spark, list(rows_before)).select(
            lit(store.layer.name).alias("layer"),
            "snapshot_date",
            lookup_by_snapshot(rows_before).alias("rows_before"),
            lookup_by_snapshot(get_row_counts(store)).alias("rows_after"),
            zeroifnull(lookup_by_snapshot(expired_counts)).alias("customers_erased"),
            lookup_by_snapshot(expired_counts).isNotNull().alias("rewritten"),
        )

    report_df = union_by_name([purge_layer(store) for store in stores])
    discard(expired_df)
    return report_df


def _rewrite(
    store: SnapshotStore,
    dates: Iterable[date],
    transform: Callable[[DataFrame], DataFrame],
    same_rows: bool,
) -> None:
    """Overwrite the snapshots with the result of `transform`, preserving each snapshot's schema."""
    by_schema = defaultdict(dict)
    for day, manifest in store.require_finished(dates).items():
        by_schema[manifest.schema.simpleString()][day] = manifest
    for manifests in by_schema.values():
        staging_name = f"_rewrite-{uuid4().hex}"
        folder = Folder(store.spark, f"{store.path}/{staging_name}")
        folder.create_temporary(outlive_a_stop=True)
        original_df = store.scan(manifests)
        staging = SnapshotStore(store.spark, folder.path, store.layer)
        staging.replace(transform(original_df), manifests)
        if same_rows and compute_fingerprints(
            staging.read(), True
        ) != compute_fingerprints(original_df, True):
            raise RuntimeError(
                f"{store.path} stays as it is, since {staging.path} has other rows"
            )
        serialized_manifests = {
            str(day): asdict(manifest) for day, manifest in manifests.items()
        }
        marker = {
            "copy": staging_name,
            "same_rows": same_rows,
            "receipts": serialized_manifests,
        }
        Folder(store.spark, store.path).write_text(
            _MARKER_FILE, json.dumps(marker), replace=True
        )
        _replace_from_copy(store, marker)
        folder.remove_temporary()


def _resume_rewrite(store: SnapshotStore) -> None:
    """Finish any interrupted rewrite and warn about leftover staging directories."""
    folder = Folder(store.spark, store.path)
    if marker := folder.read_json(_MARKER_FILE):
        _replace_from_copy(store, marker)
    for name in folder.names("_rewrite-*"):
        log.warning(
            "%s/%s holds rows of a stopped run and should be removed", store.path, name
        )


def _replace_from_copy(store: SnapshotStore, marker: dict) -> None:
    staging = SnapshotStore(store.spark, f"{store.path}/{marker['copy']}", store.layer)
    manifests = {
        as_date(day): SnapshotManifest(**fields)
        for day, fields in marker["receipts"].items()
    }
    # Read each staged file in a single task so that it produces exactly one output file.
    staged_df = staging.scan(staging.require_finished(manifests), by_file=True)
    lineage = {day: manifest.built_from for day, manifest in manifests.items()}
    store.replace(
        with_settings(staged_df, _FILE_PER_TASK_SETTINGS),
        manifests,
        lineage,
        presorted=True,
    )
    if marker["same_rows"]:
        for day, manifest in manifests.items():
            store.issue(day, manifest)
    Folder(store.spark, store.path).write_text(
        _MARKER_FILE, json.dumps(None), replace=True
    )
