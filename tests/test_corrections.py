"""Tests for applying the correction feed to stored loan-months and labels."""

from datetime import date, datetime

import pytest

from loanmart import GOLD, SnapshotStore
from loanmart.operators.labels import label_rows
from loanmart.plans.corrections import (
    merge_corrections,
    store_loan_months,
    upsert_labels,
    write_history,
)
from loanmart.schemas import CORRECTION_SCHEMA
from tests.comparison import get_file_mtimes, values
from tests.rows import (
    make_correction,
    make_df,
    make_ledger_row,
    make_loan_months_df,
    make_silver_df,
)

DATES = JUNE, JULY, AUGUST = [date(2023, month, 1) for month in (6, 7, 8)]
LEDGER = [
    make_ledger_row("untouched", JUNE),
    make_ledger_row("worsened", JULY),
    make_ledger_row("moved on", JULY),
    make_ledger_row("same label", JULY),
    make_ledger_row("deleted", AUGUST),
]
CHANGE_FEED = [
    make_correction(1, loan_id="worsened", overdue_amt=200, day=2),
    make_correction(1, loan_id="worsened", overdue_amt=200, day=2),
    make_correction(2, "delete", loan_id="worsened", day=1),
    make_correction(3, loan_id="moved on", installment_num=7),
    make_correction(4, loan_id="same label", balance=None),
    make_correction(5, loan_id="deleted", snapshot_date=AUGUST),
    make_correction(6, " DELETE ", loan_id="deleted", snapshot_date=AUGUST),
    make_correction(7, loan_id="new"),
    make_correction(8, "merge"),
    make_correction(9, loan_id=""),
    make_correction(10, snapshot_date="2023-07-15"),
]


@pytest.fixture
def feed(spark):
    return make_df(spark, CHANGE_FEED, CORRECTION_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return store_loan_months(make_silver_df(spark, LEDGER), tmp_path / "months", DATES)


def test_latest_correction_upserts_or_deletes_row(spark, feed, table):
    june_mtimes = get_file_mtimes(table.snapshot_path(JUNE))
    report = merge_corrections(feed, table)

    assert sorted(
        table.read().select("loan_id", "dpd", "balance", "change_id").collect()
    ) == [
        ("moved on", 0, 400, 3),
        ("new", 0, 400, 7),
        ("same label", 0, 0, 4),
        ("untouched", 0, 400, None),
        ("worsened", 61, 400, 1),
    ]
    assert report.rewritten == [JULY, AUGUST]
    assert get_file_mtimes(table.snapshot_path(JUNE)) == june_mtimes
    reasons = dict(
        spark.read.parquet(report.unusable.path).select("change_id", "reason").collect()
    )
    assert reasons == {8: "unknown_kind", 9: "no_loan_id", 10: "no_such_snapshot"}


def test_repeated_merge_rewrites_only_snapshots_with_new_corrections(
    spark, feed, table
):
    merge_corrections(feed, table)
    merged = values(table.read())
    assert merge_corrections(feed, table).rewritten == []
    assert values(table.read()) == merged

    extended_feed_df = make_df(
        spark,
        [*CHANGE_FEED, make_correction(11, "delete", loan_id="new")],
        CORRECTION_SCHEMA,
    )
    assert merge_corrections(extended_feed_df, table).rewritten == [JULY]
    assert [row[0] for row in merged - values(table.read())] == ["new"]


@pytest.mark.parametrize("order", [1, -1])
def test_incremental_merge_matches_full_merge_in_either_order(spark, table, order):
    for batch in [CHANGE_FEED[:2] + CHANGE_FEED[6:], CHANGE_FEED[2:6]][::order]:
        merge_corrections(make_df(spark, batch, CORRECTION_SCHEMA), table)
    expected = {
        "moved on": 3,
        "new": 7,
        "same label": 4,
        "untouched": None,
        "worsened": 1,
    }
    assert values(table.read(), "loan_id", "change_id") == dict.fromkeys(
        expected.items(), 1
    )


def test_label_upsert_matches_rebuild_and_is_idempotent(spark, feed, table, tmp_path):
    label_store = SnapshotStore(spark, tmp_path / "labels", GOLD)
    label_store.replace(label_rows(table.read()), DATES)

    changes_df = upsert_labels(feed, label_store).select(
        "loan_id", "change_type", "old_label", "new_label"
    )

    assert sorted(changes_df.collect()) == [
        ("deleted", "delete", 0, None),
        ("moved on", "delete", 0, None),
        ("new", "insert", None, 0),
        ("worsened", "update", 0, 1),
    ]
    merge_corrections(feed, table)
    assert values(label_store.read()) == values(label_rows(table.read()))
    mtimes_before = get_file_mtimes(label_store.path)
    assert upsert_labels(feed, label_store).isEmpty()
    assert get_file_mtimes(label_store.path) == mtimes_before


def test_history_records_validity_interval_per_version(spark, feed, tmp_path):
    write_history(feed, make_loan_months_df(spark, LEDGER), tmp_path / "history")
    history_df = spark.read.parquet(str(tmp_path / "history")).filter(
        "loan_id = 'worsened'"
    )
    deleted_at = datetime(2025, 1, 1)
    upserted_at = datetime(2025, 1, 2)
    assert sorted(
        history_df.drop("change_id", "loan_id", "snapshot_date").collect()
    ) == [
        (1, deleted_at, upserted_at, True, 0, None),
        (2, upserted_at, None, False, None, 61),
    ]
