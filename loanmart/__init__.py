"""A loan-performance data mart on Spark that derives default labels from a lender's ledger."""

from loanmart.dates import month_starts
from loanmart.plans.layers import build_bronze, build_gold, build_silver
from loanmart.plans.mart import Mart, run_mart
from loanmart.policy import LabelDefinition
from loanmart.sources.ledger_csv import read_ledger_csv
from loanmart.sources.snapshots import BRONZE, GOLD, SILVER, SnapshotStore

__all__ = [
    "BRONZE",
    "GOLD",
    "SILVER",
    "LabelDefinition",
    "Mart",
    "SnapshotStore",
    "build_bronze",
    "build_gold",
    "build_silver",
    "month_starts",
    "read_ledger_csv",
    "run_mart",
]
