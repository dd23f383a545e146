"""End-to-end tests across all three layers: backfills, reruns, restarts, refreshes and exports."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loanmart import (
    LabelDefinition,
    Mart,
    build_bronze,
    build_gold,
    build_silver,
    run_mart,
)
from loanmart.plans.export import export_gzip, build_export_manifest
from loanmart.plans.label_sets import LabelSets
from loanmart.plans.quarantine import validate_source
from loanmart.plans.reconciliation import reconcile
from loanmart.plans.requests import run_backfill_requests
from loanmart.queries.inputs import read_definitions
from loanmart.queries.mart import layer_gzip_export
from loanmart.schemas import DECLARED_COLUMNS, REQUEST_SCHEMA, SchemaError
from loanmart.sources.snapshots import IncompleteSnapshotError
from tests.comparison import get_file_mtimes, run_sql, values
from tests.rows import (
    CSV_HEADER,
    make_definitions_df,
    make_df,
    make_ledger_row,
    write_tables,
)

DATES = JUNE, JULY, AUGUST = [date(2023, month, 1) for month in (6, 7, 8)]
LEDGER = [
    make_ledger_row("good", JUNE),
    make_ledger_row("bad", JULY, overdue_amt=100),
    make_ledger_row("bad", JULY, overdue_amt=100),
    make_ledger_row("young", JULY, installment_num=3, overdue_amt=300),
    make_ledger_row("mid-month", "2023-07-15"),
    make_ledger_row("undated", "soon"),
]
EXPECTED_COUNTS = [(JUNE, 1, 1, 1, 0), (JULY, 3, 3, 2, 2), (AUGUST, 0, 0, 0, 0)]


@pytest.fixture
def source(spark):
    return make_df(spark, LEDGER)


@pytest.fixture
def unbuilt(spark, tmp_path):
    return Mart(spark, tmp_path / "mart")


@pytest.fixture(scope="module")
def built_folder(spark, tmp_path_factory):
    mart_dir = tmp_path_factory.mktemp("built")
    Mart(spark, mart_dir).run(make_df(spark, LEDGER), DATES)
    return mart_dir


@pytest.fixture
def mart(spark, built_folder, tmp_path):
    """Return a per-test copy of the mart built from `LEDGER`."""
    return Mart(spark, shutil.copytree(built_folder, tmp_path / "mart"))


def list_snapshot_files(mart: Mart, snapshot_date: date) -> list[dict]:
    return [
        get_file_mtimes(store.snapshot_path(snapshot_date)) for store in mart.stores
    ]


def stop(*_):
    raise ConnectionError("a stop made up for the test")


def test_run_reports_snapshot_and_undated_row_counts(unbuilt, source):
    bronze_report, silver_report, gold_report = unbuilt.run(source, DATES)
    assert bronze_report.undated_rows == 1
    assert (
        bronze_report.rows_written
        == silver_report.rows_written
        == {JUNE: 1, JULY: 3, AUGUST: 0}
    )
    assert gold_report.rows_read == silver_report.rows_written
    assert gold_report.rows_written == {JUNE: 1, JULY: 2, AUGUST: 0}
    assert sorted(unbuilt.counts(DATES).collect()) == EXPECTED_COUNTS


def test_backfill_matches_incremental_runs_across_time_zones(
    mart, source, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    incremental_mart = Mart(mart.spark, tmp_path / "one_by_one")
    for day in [*DATES, JULY]:
        incremental_mart.run(source, day)
    for incremental_store, backfill_store in zip(incremental_mart.stores, mart.stores):
        assert values(incremental_store.read()) == values(backfill_store.read())


def test_csv_export_columns_are_resolved_by_header_name(spark, tmp_path):
    row = make_ledger_row("007", overdue_amt=100) | {"a.b": "kept"}
    columns = ["a.b", *reversed(DECLARED_COLUMNS)]
    header = ",".join(columns).replace("customer_id", "Customer_ID")
    record = ",".join(row[column] for column in columns)
    (tmp_path / "export.csv").write_text(
        f"{header}\r\n{record}\r\n", encoding="utf-8-sig"
    )
    mart = run_mart(
        spark, tmp_path / "export.csv", tmp_path / "mart", "2023-07-20", "2023-07-21"
    )
    assert mart.gold.read().collect() == [("007", "C1", 1, "30dpd_6mob", JULY)]
    assert mart.silver.read().first()["a.b"] == "kept"


@pytest.mark.parametrize(
    ("header", "end", "fault"),
    [
        (CSV_HEADER.replace("balance", "owed"), "2023-07-01", "balance"),
        (CSV_HEADER, "July", "July"),
    ],
)
def test_invalid_source_or_date_fails_before_writing(
    spark, tmp_path, header, end, fault
):
    (tmp_path / "export.csv").write_text(header)
    with pytest.raises(ValueError, match=fault):
        run_mart(spark, tmp_path / "export.csv", tmp_path / "mart", "2023-06-01", end)
    assert not (tmp_path / "mart").exists()


def test_resume_after_failure_skips_completed_snapshots(unbuilt, source, monkeypatch):
    unbuilt.run(source, JUNE)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(unbuilt.silver, "finish", stop)
        unbuilt.run(source, JULY)
    with pytest.raises(IncompleteSnapshotError):
        build_gold(unbuilt.silver, unbuilt.gold, JULY)
    assert ("silver", JULY, None, None) in values(unbuilt.status(DATES))
    completed_files = (
        list_snapshot_files(unbuilt, JUNE),
        list_snapshot_files(unbuilt, JULY)[0],
    )

    reports = unbuilt.resume(source, DATES)

    assert [list(r.rows_written) for r in reports] == [
        [AUGUST],
        [JULY, AUGUST],
        [JULY, AUGUST],
    ]
    assert (
        list_snapshot_files(unbuilt, JUNE),
        list_snapshot_files(unbuilt, JULY)[0],
    ) == completed_files
    assert sorted(unbuilt.counts(DATES).collect()) == EXPECTED_COUNTS
    status = values(unbuilt.status(DATES))
    assert {
        ("bronze", JULY, 3, 1),
        ("silver", JULY, 3, 2),
        ("gold", AUGUST, 0, 2),
    } <= set(status)
    assert not any(report.rows_written for report in unbuilt.resume(source, DATES))


def test_resume_propagates_rebuilt_bronze_to_downstream_layers(mart):
    restated_df = make_df(mart.spark, [make_ledger_row("restated", JULY)])
    build_bronze(restated_df, mart.bronze, JULY)
    assert [list(r.rows_written) for r in mart.resume(restated_df, DATES)] == [
        [],
        [JULY],
        [JULY],
    ]
    assert values(mart.gold.read(JULY), "loan_id") == {("restated",): 1}


def test_refresh_rebuilds_only_snapshots_with_late_arriving_rows(mart):
    late_rows = [
        make_ledger_row("bad", JULY, overdue_amt=100, received_at=datetime(2024, 1, 1)),
        make_ledger_row(
            "off the calendar", "2023-06-15", received_at=datetime(2024, 1, 1)
        ),
    ]
    source_df = make_df(mart.spark, LEDGER + late_rows)
    june_files = list_snapshot_files(mart, JUNE)
    assert mart.refresh(source_df, DATES) == [JULY]
    assert mart.counts(JULY).collect() == [(JULY, 4, 4, 3, 3)]
    assert list_snapshot_files(mart, JUNE) == june_files
    assert mart.refresh(source_df, DATES) == []


def test_refresh_by_content_detects_updated_and_deleted_rows(mart):
    updated_rows = [
        row | {"overdue_amt": "0"} for row in LEDGER if row["loan_id"] != "good"
    ]
    assert mart.refresh(make_df(mart.spark, updated_rows), DATES, by_content=True) == [
        JUNE,
        JULY,
    ]
    assert sorted(mart.counts([JUNE, JULY]).collect()) == [
        (JUNE, 0, 0, 0, 0),
        (JULY, 3, 3, 2, 0),
    ]
    assert mart.refresh(make_df(mart.spark, updated_rows), DATES, by_content=True) == []


def test_new_label_definition_overwrites_only_requested_dates(mart):
    mtimes_before = get_file_mtimes(mart.silver.path), list_snapshot_files(mart, JUNE)
    build_gold(mart.silver, mart.gold, JULY, LabelDefinition(min_dpd=60, at_mob=3))
    labels = values(mart.gold.read(), "loan_id", "label", "label_def")
    assert labels == {("good", 0, "30dpd_6mob"): 1, ("young", 1, "60dpd_3mob"): 1}
    assert (
        get_file_mtimes(mart.silver.path),
        list_snapshot_files(mart, JUNE),
    ) == mtimes_before


def test_build_silver_rejects_layer_missing_declared_columns(mart):
    with pytest.raises(SchemaError, match="due_amt"):
        build_silver(mart.gold, mart.silver, JULY)


def test_label_sets_coexist_and_are_rebuilt_independently(mart, tmp_path):
    standard_def = LabelDefinition(30, 6)
    early_def = LabelDefinition(60, 3)
    label_sets = LabelSets(mart.spark, tmp_path / "label_sets")
    label_sets.build(
        mart.silver.read(),
        DATES,
        make_definitions_df(mart.spark, standard_def, early_def, standard_def),
    )
    assert values(label_sets.read(), "label_def") == {
        (standard_def.name,): 3,
        (early_def.name,): 1,
    }
    assert values(label_sets.store(early_def.name).read(JULY), "loan_id") == {
        ("young",): 1
    }

    standard_mtimes = get_file_mtimes(label_sets.store(standard_def.name).path)
    filtered_df = mart.silver.read().filter("loan_id != 'young'")
    label_sets.build(filtered_df, JULY, make_definitions_df(mart.spark, early_def))
    assert values(label_sets.read()) == values(mart.gold.read())
    assert get_file_mtimes(label_sets.store(standard_def.name).path) == standard_mtimes


def test_definition_with_missing_parameter_is_logged(spark, caplog, tmp_path):
    rows = [{"min_dpd": min_dpd, "at_mob": 6} for min_dpd in (30, 30, None)]
    data_dir = write_tables(tmp_path, {"label_definitions": rows})
    assert read_definitions(spark, data_dir).collect() == [(30, 6, "30dpd_6mob")]
    assert "1 definitions lack a parameter" in caplog.text


def test_reported_schemas_match_read_schemas(mart):
    column_types = {
        (layer, name): data_type for layer, name, data_type in mart.schemas().collect()
    }
    assert column_types == {
        (s.layer.name, n): t for s in mart.stores for n, t in s.read().dtypes
    }
    assert len(column_types) == 35
    assert (column_types["bronze", "due_amt"], column_types["silver", "due_amt"]) == (
        "string",
        "float",
    )
    assert column_types["bronze", "received_at"] == "timestamp_ntz"


def test_export_writes_gzip_copy_and_is_idempotent(mart, tmp_path):
    silver_mtimes = get_file_mtimes(mart.silver.path)
    export = export_gzip(mart.silver, tmp_path / "export")
    assert values(export.read()) == values(mart.silver.read())
    assert get_file_mtimes(mart.silver.path) == silver_mtimes

    part_files = {
        day: list(Path(export.snapshot_path(day)).glob("part-*")) for day in DATES
    }
    assert (
        pq.read_metadata(part_files[JULY][0]).row_group(0).column(0).compression
        == "GZIP"
    )
    sizes = {day: sum(part.stat().st_size for part in part_files[day]) for day in DATES}
    manifest = sorted(build_export_manifest(export, col("dpd") >= 60).collect())
    assert manifest == [
        ("silver", JUNE, 1, 0, sizes[JUNE]),
        ("silver", JULY, 3, 1, sizes[JULY]),
    ]

    export_mtimes = get_file_mtimes(export.path)
    assert get_file_mtimes(export_gzip(mart.silver, export.path).path) == export_mtimes
    with pytest.raises(ValueError, match="the layer itself"):
        export_gzip(mart.silver, mart.silver.path)


def test_silver_and_gold_export_manifest_matches_ledger(spark, data_dirs):
    sql = """
        SELECT 'silver', snapshot_date, count(*), count(*) FILTER (bad) FROM silver GROUP BY ALL
        UNION ALL
        SELECT 'gold', snapshot_date, count(*), count(*) FILTER (label = 1) FROM labels GROUP BY ALL
    """
    expected = [tuple(row.values()) for row in run_sql(sql, data_dirs["odd"])]
    manifest = layer_gzip_export(spark, data_dirs["odd"]).collect()
    assert sorted(row[:4] for row in manifest) == sorted(expected)
    assert all(row.byte_count > 0 for row in manifest)


def test_reconciliation_identifies_layer_with_missing_rows(mart, source):
    assert reconcile(source, mart, DATES).balances
    mart.gold.replace(mart.gold.read(JUNE), JULY)
    assert reconcile(source, mart, DATES).surplus == {
        "bronze": 0,
        "silver": 0,
        "gold": -2,
    }


def test_validation_splits_source_into_passed_and_quarantined_rows(spark, tmp_path):
    rows = [
        make_ledger_row("sound", due_amt="NaN", balance=None),
        make_ledger_row("", tenure=" "),
    ]
    validation = validate_source(make_df(spark, rows), tmp_path / "screened")
    assert values(validation.passed, "loan_id") == {("sound",): 1}
    quarantined_df = validation.quarantined.select("tenure", "faulty_columns")
    assert quarantined_df.collect() == [(" ", ["loan_id", "tenure"])]


def test_backfill_request_with_mistyped_year_runs_alongside_valid_request(mart, source):
    rows = [(1, "2023-01-01", "2204-12-01"), (2, "2023-07-01", "2023-07-01")]
    requests_df = mart.spark.createDataFrame(rows, REQUEST_SCHEMA)
    results_df = run_backfill_requests(
        requests_df, source.filter("loan_id != 'good'"), mart
    )
    assert sorted(results_df.collect()) == [
        (1, "built", 2184, 3, 3, 2, 2),
        (2, "built", 1, 3, 3, 2, 2),
    ]
    assert mart.gold.dates() == DATES


def test_arrival_times_are_converted_to_utc_or_reported_as_unparseable(spark, unbuilt):
    raw_timestamps = [
        "2023-07-01 10:00:00+02:00",
        "2023-07-01T08:00:00Z",
        "2023-07-01 08:00",
        "01/07/2023",
    ]
    source_df = make_df(
        spark,
        [make_ledger_row(remark=timestamp) for timestamp in [*raw_timestamps, None]],
    )
    report = build_bronze(
        source_df.withColumn("Received_At", col("remark")), unbuilt.bronze, JULY
    )
    assert values(report.read_back(), "received_at") == {
        (datetime(2023, 7, 1, 8),): 3,
        (None,): 2,
    }
    assert report.unreadable_arrivals == 1


def test_large_multiline_csv_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    remarks = {f"L{n}": f"first line\nsecond, {n}" for n in range(1000)}
    fields = "C1,2023-01-01,10,6,1000,100,100,0,400,2023-07-01"
    records = [f'{loan_id},{fields},"{remark}"' for loan_id, remark in remarks.items()]
    (tmp_path / "export.csv").write_text("\n".join([f"{CSV_HEADER},remark", *records]))
    mart = run_mart(spark, tmp_path / "export.csv", tmp_path / "mart", JULY, JULY)
    assert values(mart.silver.read(), "loan_id", "remark") == dict.fromkeys(
        remarks.items(), 1
    )
    assert all(len(store.file_names(JULY)) > 1 for store in mart.stores)
