"""Tests for the correctness and execution cost of borrower feature aggregation."""

from datetime import date

from loanmart.operators.features import compute_borrower_features
from loanmart.policy import CALENDAR
from loanmart.sources.snapshots import SILVER, SnapshotStore
from tests.comparison import get_physical_plan
from tests.rows import make_ledger_row, make_loan_history, make_silver_df

JULY = date(2023, 7, 1)


def test_exploded_rows_are_shuffled_only_as_customer_aggregates(spark):
    rows = (
        make_loan_history("ended", [0, 0, 2])
        + make_loan_history("L1", [0] * 5)
        + make_loan_history("L2", [0] * 5)
    )
    features_df = compute_borrower_features(make_silver_df(spark, rows), CALENDAR)
    assert (
        "C1",
        JULY,
        3,
        1,
        59,
        0.8,
        date(2023, 5, 1),
        1200.0,
    ) in features_df.collect()
    assert (
        get_physical_plan(features_df).partition("Generate")[0].count("Exchange") == 1
    )


def test_large_layer_is_read_in_small_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loanmart.session.PACKED_SPLIT_BYTES", 1024, raising=False)
    monkeypatch.setattr("loanmart.sources.snapshots._FEW_ROWS", 0, raising=False)
    silver = SnapshotStore(spark, tmp_path, SILVER)
    silver.replace(make_silver_df(spark, [make_ledger_row()]), JULY)
    assert silver.read().rdd.getNumPartitions() >= silver.byte_count(JULY) / 1024 > 1
