"""Tests for compacting and purging stored layers, including recovery from interrupted runs."""

import gzip
from datetime import date

import pytest

from loanmart import BRONZE, SILVER, Mart, SnapshotStore
from loanmart.operators.bronze import to_bronze
from loanmart.plans.upkeep import compact, purge_customers
from tests.comparison import get_file_mtimes, values
from tests.costs import measured
from tests.rows import make_df, make_ledger_row, make_silver_df

DATES = JUNE, JULY, AUGUST = [date(2023, month, 1) for month in (6, 7, 8)]


def stop(*_):
    raise ConnectionError("a stop made up for the test")


def test_compaction_merges_only_fragmented_snapshots_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_ledger_row("alone", JUNE),
        *[make_ledger_row(f"L{i % 9}") for i in range(40)],
    ]
    store = SnapshotStore(spark, tmp_path, SILVER)
    store.replace(make_silver_df(spark, rows).repartition(5), [JUNE, JULY])
    before = (
        values(store.read()),
        store.receipts(DATES),
        get_file_mtimes(store.snapshot_path(JUNE)),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "finish", stop)
        compact(store)

    compact(store)

    after = (
        values(store.read()),
        store.receipts(DATES),
        get_file_mtimes(store.snapshot_path(JUNE)),
    )
    assert after == before
    assert len(store.file_names(JULY)) == 1
    assert compact(store) == []


def test_interrupted_purge_resumes_and_removes_all_purged_customer_data(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_ledger_row("L1", JUNE, customer_id="former"),
        make_ledger_row("L1", JULY, customer_id="former", installment_num=7),
        *[make_ledger_row("L2", snapshot_date) for snapshot_date in (JULY, AUGUST)],
        make_ledger_row("L3", JULY, customer_id=None),
    ]
    mart = Mart(spark, tmp_path)
    mart.run(make_df(spark, rows), DATES)
    august_mtimes = get_file_mtimes(mart.silver.snapshot_path(AUGUST))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(mart.bronze, "finish", stop)
        purge_customers(mart, AUGUST)

    report_df = purge_customers(mart, AUGUST).filter("rewritten")

    assert report_df.collect() == [
        ("silver", JUNE, 1, 0, 1, True),
        ("silver", JULY, 3, 2, 1, True),
    ]
    expected_counts = [(JUNE, 0, 0, 0, 0), (JULY, 2, 2, 2, 0), (AUGUST, 1, 1, 1, 0)]
    assert sorted(mart.counts(DATES).collect()) == expected_counts
    assert get_file_mtimes(mart.silver.snapshot_path(AUGUST)) == august_mtimes
    assert not [
        file for file in get_file_mtimes(tmp_path) if b"former" in file.read_bytes()
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")
    )
    assert b"L2" in decompressed and b"former" not in decompressed


def test_bronze_compaction_does_not_shuffle_or_sort_rows(spark, tmp_path):
    bronze_df = to_bronze(
        make_df(spark, [make_ledger_row(f"L{i}") for i in range(500)])
    )
    store = SnapshotStore(spark, tmp_path, BRONZE)
    store.replace(bronze_df.repartition(5), JULY)
    with measured(spark) as metrics:
        assert compact(store) == [JULY]
    assert (
        metrics.shuffled_rows < 20
        and metrics.writers_memory == 0 < metrics.written_bytes
    )
    assert (len(store.file_names(JULY)), values(store.read())) == (1, values(bronze_df))
