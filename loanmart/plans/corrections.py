"""Apply the correction feed to stored tables, rewriting only the affected snapshots."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, format_string, xxhash64

from loanmart.dates import Dates, as_dates
from loanmart.operators.bronze import filter_by_snapshot_dates
from loanmart.operators.corrections import (
    CHANGE_ORDER,
    apply_corrections,
    apply_label_changes,
    compute_label_changes,
    newest_corrections,
    init_corrected_table,
    get_invalid_corrections,
    get_valid_corrections,
    build_version_history,
)
from loanmart.operators.loan_months import loan_months
from loanmart.policy import CALENDAR, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import LOAN_MONTH_KEY
from loanmart.sources.folders import Folder
from loanmart.sources.scratch import materialize
from loanmart.sources.set_aside import QuarantineTable, quarantine_rows
from loanmart.sources.snapshots import CORRECTED, SnapshotStore, rebalance_by_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """The snapshots rewritten by a merge, and the quarantine table of invalid corrections."""

    rewritten: list[date]
    unusable: QuarantineTable


def store_loan_months(
    silver: DataFrame, path: str, dates: Dates = CALENDAR
) -> SnapshotStore:
    """Write the uncorrected loan-months for `dates` to the merge target table."""
    dates = as_dates(dates)
    table = SnapshotStore(silver.sparkSession, path, CORRECTED)
    loan_months_df = loan_months(filter_by_snapshot_dates(silver, dates))
    table.replace(rebalance_by_snapshot(init_corrected_table(loan_months_df)), dates)
    return table


def merge_corrections(feed: DataFrame, table: SnapshotStore) -> MergeReport:
    """Merge the feed into a stored table of corrected loan-months.

    The feed may arrive in full or in batches, in any order. Each snapshot's manifest records the
    last corrections applied, so a rerun rewrites only snapshots with new ones. If an interrupted
    run leaves a snapshot incomplete, rerun `store_loan_months` for that date and merge the full
    feed again.
    """
    dates = table.dates()
    latest_df = _get_latest_corrections(feed, table)
    digest = format_string(
        "%d corrections %x", count("*"), bit_xor(xxhash64("change_id"))
    )
    lineage = dict(latest_df.groupBy("snapshot_date").agg(digest).collect())
    stale_dates = table.outdated(lineage)
    merged_df = apply_corrections(
        table.read(stale_dates), filter_by_snapshot_dates(latest_df, stale_dates)
    )
    table.replace(rebalance_by_snapshot(merged_df), stale_dates, lineage)
    quarantine_table = quarantine_rows(
        get_invalid_corrections(feed, dates),
        f"{table.path}/_unusable",
        "corrections are unusable",
    )
    return MergeReport(stale_dates, quarantine_table)


def upsert_labels(
    feed: DataFrame,
    label_store: SnapshotStore,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Apply a full or partial feed to the stored loan-month labels and return the changes."""
    dates = label_store.dates()
    latest_df = _get_latest_corrections(feed, label_store)
    # Materialize the changes before overwriting the labels they are computed from.
    changes_df = materialize(
        compute_label_changes(label_store.read(dates), latest_df, definition)
    )
    change_counts = dict(changes_df.groupBy("snapshot_date").count().collect())
    updated_df = apply_label_changes(
        label_store.read(change_counts), changes_df, definition
    )
    label_store.replace(rebalance_by_snapshot(updated_df), change_counts)
    log.info(
        "%d labels changed in %d snapshots",
        sum(change_counts.values()),
        len(change_counts),
    )
    return changes_df


def write_history(
    feed: DataFrame, loan_months_df: DataFrame, path: str, dates: Dates = CALENDAR
) -> DataFrame:
    """Write the feed's loan-month version history to a new table, and return the table."""
    history_df = build_version_history(
        get_valid_corrections(feed, as_dates(dates)), loan_months_df
    )
    history_df.write.parquet(str(path))
    return feed.sparkSession.read.schema(history_df.schema).parquet(str(path))


def _get_latest_corrections(feed: DataFrame, table: SnapshotStore) -> DataFrame:
    """Return the latest correction for each loan-month in `feed`, across this and earlier feeds.

    Every correction that becomes the latest, including deletes, is written to a journal alongside
    the table. It is append-only and tolerates duplicates, so an interrupted run cannot corrupt it.
    """
    spark = table.spark
    journal = Folder(table.spark, f"{table.path}/_corrections")
    latest_df = materialize(
        newest_corrections(get_valid_corrections(feed, table.dates()))
    )
    if not journal.holds("part-*"):
        latest_df.write.parquet(journal.path, mode="append")
        return latest_df
    journal_df = spark.read.schema(latest_df.schema).parquet(f"{journal.path}/part-*")
    journal_df = materialize(journal_df.join(latest_df, LOAN_MONTH_KEY, "semi"))
    latest_df = materialize(newest_corrections(latest_df.unionByName(journal_df)))
    new_entries_df = latest_df.join(journal_df, LOAN_MONTH_KEY + CHANGE_ORDER, "anti")
    if not new_entries_df.isEmpty():
        new_entries_df.write.parquet(journal.path, mode="append")
    return latest_df
