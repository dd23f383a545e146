"""Tests for streaming jobs across micro-batches, restarts and crashes between write and checkpoint."""

import re
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanmart import Mart, build_silver
from loanmart.queries import streams
from loanmart.sources.folders import Folder
from loanmart.sources.tables import CORRECTIONS, DELIVERIES, LEDGER, InputTable
from loanmart.streaming.corrections import CorrectionUpsert
from loanmart.streaming.first_sightings import OutcomeMatcher, LedgerDeduplicator
from loanmart.streaming.layers import BronzeIngest, LabelFeed, MartFeed
from loanmart.streaming.logs import UpsertLog
from loanmart.streaming.monitors import ArrivalMonitor, BadRateCurve, LoanStatusMonitor
from tests.comparison import get_file_mtimes, values
from tests.rows import (
    CSV_HEADER,
    make_arrow_table,
    make_correction,
    make_delivery,
    make_df,
    make_ledger_row,
)

JULY = date(2023, 7, 1)
NOVEMBER = date(2023, 11, 1)
JOBS = {
    BronzeIngest: (DELIVERIES, streams.stream_bronze_ingest),
    LabelFeed: (LEDGER, streams.stream_gold_labels),
    MartFeed: (LEDGER, streams.stream_gold_labels),
    BadRateCurve: (LEDGER, streams.stream_bad_rate_by_mob),
    LoanStatusMonitor: (LEDGER, streams.stream_loan_status),
    ArrivalMonitor: (LEDGER, streams.stream_arrival_monitor),
    LedgerDeduplicator: (LEDGER, streams.stream_drop_resent_rows),
    OutcomeMatcher: (LEDGER, streams.stream_label_outcome_match),
    CorrectionUpsert: (CORRECTIONS, streams.stream_corrections_upsert),
}


@pytest.fixture
def job_after(spark, tmp_path):
    """Return a factory that appends an input file and recreates the job on the same storage."""

    def make_job(job_type, rows):
        table = JOBS[job_type][0]
        append_parquet_file(tmp_path, table, rows)
        return job_type(table.stream(spark, tmp_path), tmp_path / "job")

    return make_job


def append_parquet_file(data_dir: Path, table: InputTable, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, table.schema), table_dir / f"{uuid4().hex}.parquet"
    )


def crash(*_):
    raise ConnectionError("a crash made up for the test")


def test_match_is_written_once_in_batch_that_completes_it(job_after):
    outcome_row = make_ledger_row("L1", NOVEMBER, installment_num=10, overdue_amt=300)
    assert job_after(OutcomeMatcher, [outcome_row]).catch_up().isEmpty()
    job_after(OutcomeMatcher, [make_ledger_row("L1", JULY)]).catch_up()
    job = job_after(
        OutcomeMatcher, [outcome_row, make_ledger_row("L1", JULY, overdue_amt=100)]
    )
    job.catch_up()
    assert job.found.read(1).collect() == [("L1", JULY, 0, 1, NOVEMBER)]
    assert job.found.read(2).collect() == [("L1", JULY, 1, 1, NOVEMBER)]


def test_late_row_updates_delinquency_history_but_not_current_status(job_after):
    job_after(
        LoanStatusMonitor, [make_ledger_row("L1", NOVEMBER), make_ledger_row("quiet")]
    ).catch_up()
    job = job_after(LoanStatusMonitor, [make_ledger_row("L1", JULY, overdue_amt=100)])
    job.catch_up()
    assert job.updates.changes(1).collect() == [("L1", JULY, NOVEMBER, 0, 30, JULY)]


def test_delivery_with_only_rejected_files_is_quarantined(job_after):
    job = job_after(
        BronzeIngest, [make_delivery(1, CSV_HEADER.replace("tenure", "term"))]
    )
    assert job.catch_up().isEmpty()
    assert job.rejected.read().select("file_id", "missing_columns").collect() == [
        (1, ["tenure"])
    ]


def test_partially_written_batch_is_replayed_and_tombstones_are_preserved(
    job_after, monkeypatch
):
    job_after(
        CorrectionUpsert,
        [make_correction(1, "delete", day=9), make_correction(2, "merge")],
    ).catch_up()
    failing_job = job_after(CorrectionUpsert, [make_correction(3, loan_id="L2")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "write_text", crash)
        failing_job.catch_up()

    job = job_after(CorrectionUpsert, [make_correction(4, day=1)])
    assert values(job.catch_up(), "loan_id", "is_deleted") == {
        ("L1", True): 1,
        ("L2", False): 1,
    }
    assert values(job.unusable.read(), "change_id", "reason") == {
        (2, "unknown_kind"): 1
    }


def test_streaming_after_backfill_matches_full_batch_run(
    spark, job_after, tmp_path, monkeypatch
):
    early_rows = [make_ledger_row("early")]
    late_rows = [make_ledger_row("late"), make_ledger_row("new month", NOVEMBER)]
    mart = Mart(spark, tmp_path / "job")
    batch_mart = Mart(spark, tmp_path / "whole")
    mart.run(make_df(spark, early_rows), JULY)
    failing_job = job_after(MartFeed, late_rows)
    monkeypatch.setattr(failing_job.mart.silver, "issue", crash)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        failing_job.catch_up()

    job_after(MartFeed, early_rows).catch_up()

    batch_mart.run(
        make_df(spark, early_rows + late_rows + early_rows), [JULY, NOVEMBER]
    )
    for stream_store, batch_store in zip(mart.stores, batch_mart.stores):
        assert values(stream_store.read()) == values(batch_store.read())
        assert [
            manifest.row_count
            for manifest in stream_store.receipts(stream_store.dates()).values()
        ] == [3, 1]


def test_silver_is_built_from_backfilled_and_streamed_bronze(
    spark, job_after, tmp_path
):
    mart = Mart(spark, tmp_path / "job")
    mart.run(make_df(spark, [make_ledger_row("backfilled", remark="kept")]), JULY)
    record = "delivered,C1,2023-01-01,10,6,1000,100,100,0,400,2023-07-01"
    for file_id in (1, 2):
        job_after(
            BronzeIngest, [make_delivery(file_id, f"{CSV_HEADER}\n{record}")]
        ).catch_up()
    silver_df = build_silver(mart.bronze, mart.silver, JULY).read_back()
    expected = [
        ("backfilled", "kept", 0),
        ("delivered", None, 1),
        ("delivered", None, 2),
    ]
    assert values(silver_df, "loan_id", "remark", "file_id") == dict.fromkeys(
        expected, 1
    )


def test_upsert_log_stays_bounded_after_replays_and_interrupted_compaction(
    spark, tmp_path
):
    def make_batch(batch_id: int):
        keys_df = spark.range(2, numPartitions=1)
        return keys_df.selectExpr(
            f"nullif(id * {batch_id + 1}, 0) AS key", f"{batch_id} AS value"
        )

    log = UpsertLog(spark, tmp_path, make_batch(0).schema, ["key"], interval=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        log.append(make_batch(batch_id), batch_id)
    (tmp_path / "base-b" / "_batch.json").unlink()
    assert dict(log.read().collect()) == {None: 3, 1: 0, 2: 1, 3: 2, 4: 3}

    log.append(make_batch(3), 3)
    base_mtimes = get_file_mtimes(tmp_path / "base-b")
    log.append(make_batch(4), 4)
    assert values(log.read()) == dict.fromkeys(
        [(None, 4), *((n + 1, n) for n in range(5))], 1
    )
    assert get_file_mtimes(tmp_path / "base-b") == base_mtimes
    assert len(list(tmp_path.iterdir())) == 4


def test_backward_clock_jump_does_not_drop_or_duplicate_matches(job_after):
    outcome_row = make_ledger_row("L1", NOVEMBER, installment_num=10)
    job_after(OutcomeMatcher, [make_ledger_row("L1", JULY), outcome_row]).catch_up()
    failing_job = job_after(
        OutcomeMatcher, [make_ledger_row("L1", JULY, overdue_amt=100), outcome_row]
    )
    failing_job.store = crash
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up()
    offsets_dir = Folder(failing_job.spark, f"{failing_job.checkpoint}/offsets")
    backdated_entry = re.sub(
        r'"batchTimestampMs":\d+', '"batchTimestampMs":1000', offsets_dir.read_text("1")
    )
    offsets_dir.write_text("1", backdated_entry, replace=True)

    matches_df = job_after(OutcomeMatcher, [outcome_row]).catch_up()
    assert values(matches_df, "label", "outcome") == {(0, 0): 1, (1, 0): 1}
