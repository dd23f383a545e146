"""Tests that per-task memory usage stays bounded as the ledger grows."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from loanmart.models.cases import with_outcome
from loanmart.plans.quarantine import validate_source
from loanmart.queries import models
from loanmart.queries.streams import stream_drop_resent_rows
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import LEDGER
from tests.comparison import values
from tests.costs import measured
from tests.rows import (
    make_arrow_table,
    make_ledger_row,
    make_loan_history,
    make_loan_months_df,
)

FILES, ROWS_PER_FILE = 3, 100


@pytest.fixture
def data_dir(tmp_path, configure, monkeypatch):
    """Write identical files, each at the per-task size limit, that Spark would otherwise read in one task."""
    configure(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    arrow_table = make_arrow_table(
        [make_ledger_row(f"L{n}") for n in range(ROWS_PER_FILE)], LEDGER.schema
    )
    table_dir = tmp_path / f"{LEDGER.name}.parquet"
    table_dir.mkdir()
    for file_index in range(FILES):
        pq.write_table(arrow_table, table_dir / f"{file_index}.parquet")
    file_size = (table_dir / "0.parquet").stat().st_size
    for limit_name in (
        "session.PACKED_SPLIT_BYTES",
        "streaming.first_sightings._BYTES_PER_STATE_TASK",
    ):
        monkeypatch.setattr(f"loanmart.{limit_name}", file_size, raising=False)
    return str(tmp_path)


def test_deduplication_processes_backlog_in_bounded_batches(
    spark, data_dir, monkeypatch
):
    job_dir = f"{data_dir}/job"
    monkeypatch.setattr("loanmart.queries.streams.scratch_folder", lambda _: job_dir)
    assert (
        list(values(stream_drop_resent_rows(spark, data_dir)).values())
        == [1] * ROWS_PER_FILE
    )
    assert len(list(Path(job_dir).glob("_checkpoint/commits/[0-9]"))) == FILES


def test_stream_reads_micro_batch_in_bounded_splits(spark, data_dir):
    partition_ids = []
    partition_ids_df = LEDGER.stream(spark, data_dir).select(spark_partition_id())
    writer = partition_ids_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_ids.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{data_dir}/job"
    ).awaitTermination()
    assert len(set(partition_ids)) == FILES


def test_source_validation_writes_without_sorting(spark, data_dir):
    source_df = LEDGER.read(spark, data_dir).replace("L7", "")
    with measured(spark) as metrics:
        validation_result = validate_source(source_df, f"{data_dir}/screened")
    assert validation_result.quarantined.count() == FILES
    assert metrics.writers_memory == 0 < metrics.written_bytes


def estimate_partial_aggregation_tasks(loan_months_df) -> float:
    """Estimate the scan task count from shuffled rows, as each task emits one row per loan."""
    with measured(loan_months_df.sparkSession) as metrics:
        assert [row.row_count for row in loan_months_df.collect()] == [
            FILES
        ] * ROWS_PER_FILE
    return metrics.shuffled_rows / ROWS_PER_FILE


def test_backtest_sorts_ledger_in_bounded_splits(spark, data_dir):
    with patch.object(models, "run_backtest") as mock_backtest:
        models.default_model_backtest(spark, data_dir)
    assert estimate_partial_aggregation_tasks(mock_backtest.call_args.args[0]) == FILES


def test_with_outcome_shuffles_only_observation_and_outcome_months(spark):
    loan_months_df = materialize(
        make_loan_months_df(spark, make_loan_history("L1", [0] * 10 + [1]))
    )
    with measured(spark) as metrics:
        cases = values(
            with_outcome(loan_months_df, 6, 10, owed=col("overdue_amt")), "mob", "owed"
        )
    assert (cases, metrics.shuffled_rows) == ({(6, 100.0): 1}, 2)


def test_overdue_forecast_sorts_ledger_in_bounded_splits(spark, data_dir):
    with patch.object(models, "forecast_overdue") as mock_forecast:
        models.final_overdue_regression(spark, data_dir)
    assert estimate_partial_aggregation_tasks(mock_forecast.call_args.args[0]) == FILES
