"""Load delivered ledger files with varying headers into the bronze and silver layers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from loanmart.dates import Dates, as_dates
from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.operators.deliveries import parse_accepted_files, get_rejected_files
from loanmart.operators.silver import transform_to_silver
from loanmart.plans.layers import BuildReport, build_bronze
from loanmart.sources.set_aside import QuarantineTable, quarantine_rows
from loanmart.sources.snapshots import SnapshotStore, rebalance_by_snapshot


@dataclass(frozen=True)
class DeliveryReport:
    """The build report for accepted files, and the quarantine table of rejected files."""

    loaded: BuildReport
    rejected: QuarantineTable


def load_into_bronze(
    files_df: DataFrame,
    bronze: SnapshotStore,
    dates: Dates,
    extra_columns: Sequence[str] = (),
) -> DeliveryReport:
    """Overwrite the bronze snapshots for `dates` with the records from the accepted files."""
    build_report = build_bronze(
        parse_accepted_files(files_df, extra_columns), bronze, dates
    )
    return DeliveryReport(build_report, _quarantine_rejected_files(files_df, bronze))


def load_into_silver(
    files_df: DataFrame,
    silver: SnapshotStore,
    dates: Dates,
    extra_types: Mapping[str, DataType],
) -> DeliveryReport:
    """Overwrite the silver snapshots for `dates` directly from the accepted files.

    Every snapshot includes the undeclared columns in `extra_types`, even if its files lack them.
    """
    dates = as_dates(dates)
    bronze_df = filter_by_snapshot_dates(
        to_bronze(parse_accepted_files(files_df, list(extra_types))), dates
    )
    rows_written = silver.replace(
        transform_to_silver(rebalance_by_snapshot(bronze_df), extra_types), dates
    )
    return DeliveryReport(
        BuildReport(silver, rows_written, rows_written),
        _quarantine_rejected_files(files_df, silver),
    )


def _quarantine_rejected_files(
    files_df: DataFrame, store: SnapshotStore
) -> QuarantineTable:
    return quarantine_rows(
        get_rejected_files(files_df),
        f"{store.path}/_rejected_files",
        "files are rejected",
    )
