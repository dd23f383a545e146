"""Tests for loading CSV exports that span multiple input splits and contain multiline values."""

import csv
import gzip

import pytest

import loanmart
from loanmart.queries.mart import bronze_backfill
from loanmart.schemas import DECLARED_COLUMNS
from tests.comparison import values
from tests.costs import measured
from tests.rows import CSV_HEADER, make_ledger_row, write_tables

JUNE, JULY = "2023-06-01", "2023-07-01"
# Synthetic multiline remark whose embedded lines look like complete CSV records.
REMARK_WITH_EMBEDDED_HEADERS = "\n".join(["as sent:", *[CSV_HEADER] * 3, "end"])
ROWS = [
    make_ledger_row(
        f"L{n}",
        JULY if n % 20 else JUNE,
        remark=None if n % 500 else REMARK_WITH_EMBEDDED_HEADERS,
    )
    for n in range(5000)
]


@pytest.fixture
def export(tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "128k"})
    with (tmp_path / "export.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, [*DECLARED_COLUMNS, "remark", "received_at"])
        writer.writeheader()
        writer.writerows(ROWS)
    return tmp_path / "export.csv"


def test_shuffles_only_lines_of_multiline_values(spark, export):
    with measured(spark) as metrics:
        actual = values(loanmart.read_ledger_csv(spark, export), "loan_id", "remark")
    assert actual == {(row["loan_id"], row["remark"]): 1 for row in ROWS}
    assert 0 < metrics.shuffled_rows < len(ROWS) / 10


def test_multiline_value_with_record_like_lines_can_span_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    value = "a,b\n" * 80
    (tmp_path / "export.csv").write_text(f'x,y\n{value}long,"{value}"\n{value}')
    actual = values(loanmart.read_ledger_csv(spark, tmp_path))
    assert actual == {("a", "b"): 160, ("long", value): 1}


def test_backfill_shuffles_rows_once(spark, export, tmp_path):
    bronze = loanmart.Mart(spark, tmp_path / "mart").bronze
    with measured(spark) as metrics:
        loanmart.build_bronze(
            loanmart.read_ledger_csv(spark, export), bronze, [JUNE, JULY]
        )
    assert bronze.read().count() == len(ROWS) <= metrics.shuffled_rows < 1.1 * len(ROWS)


def test_full_run_writes_fewer_bytes_than_export_size(spark, export, tmp_path):
    with measured(spark) as metrics:
        mart = loanmart.run_mart(spark, export, tmp_path / "mart", JUNE, JULY)
    assert mart.gold.read().count() == len(ROWS)
    assert 0 < metrics.written_bytes < export.stat().st_size


def test_one_snapshot_is_loaded_without_shuffling_the_others(spark, export, tmp_path):
    bronze = loanmart.Mart(spark, tmp_path / "mart").bronze
    with measured(spark) as metrics:
        loanmart.build_bronze(loanmart.read_ledger_csv(spark, export), bronze, JUNE)
    assert (
        bronze.read().count() == len(ROWS) / 20 <= metrics.shuffled_rows < len(ROWS) / 5
    )


def test_export_and_bronze_combined_are_smaller_than_uncompressed_csv(
    spark, export, tmp_path
):
    data_dir = write_tables(tmp_path, {"loan_ledger": ROWS})
    with measured(spark) as metrics:
        actual = values(bronze_backfill(spark, data_dir), "loan_id", "remark")
    assert actual == {(row["loan_id"], row["remark"]): 1 for row in ROWS}
    assert 0 < metrics.written_bytes < export.stat().st_size / 2


def test_full_run_does_not_shuffle_raw_lines_of_gzipped_export(
    spark, export, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    gzip_path = tmp_path / "export.csv.gz"
    assert gzip_path.write_bytes(gzip.compress(export.read_bytes())) > 8 << 10
    with measured(spark) as metrics:
        mart = loanmart.run_mart(spark, gzip_path, tmp_path / "mart", JUNE, JULY)
    actual = values(mart.silver.read(), "loan_id", "remark")
    assert actual == {(row["loan_id"], row["remark"]): 1 for row in ROWS}
    # Only the bronze rows are shuffled, plus one row to infer the type of the remark column.
    assert metrics.shuffled_rows == len(ROWS) + 1


def test_other_snapshots_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, export, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    test_one_snapshot_is_loaded_without_shuffling_the_others(spark, export, tmp_path)


def test_bloom_filter_false_positives_are_preserved_as_records(
    spark, export, monkeypatch
):
    monkeypatch.setattr("loanmart.sieve._WORD_BITS", 1)
    actual = values(loanmart.read_ledger_csv(spark, export), "loan_id", "remark")
    assert actual == {(row["loan_id"], row["remark"]): 1 for row in ROWS}
