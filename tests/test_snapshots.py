"""Tests for snapshot storage: lossless round trips, per-date overwrites and completeness checks."""

import csv
import io
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from loanmart import BRONZE, GOLD, SILVER, SnapshotStore, build_bronze, read_ledger_csv
from loanmart.operators.bronze import to_bronze
from loanmart.schemas import SchemaError
from loanmart.sources.ledger_csv import write_ledger_csv
from loanmart.sources.scratch import materialize
from loanmart.sources.snapshots import MANIFEST_FILE, IncompleteSnapshotError
from tests.comparison import get_file_mtimes, get_physical_plan, values
from tests.odd_tables import EDGE_CASE_REMARKS
from tests.rows import make_df, make_ledger_row, make_silver_df

JUNE, JULY, AUGUST = (date(2023, month, 1) for month in (6, 7, 8))


def fill(store: SnapshotStore, dates: list[date], **loans: date) -> dict[date, int]:
    rows = [
        make_ledger_row(loan_id, snapshot_date)
        for loan_id, snapshot_date in loans.items()
    ]
    if store.layer is BRONZE:
        return store.replace(to_bronze(make_df(store.spark, rows)), dates)
    return store.replace(make_silver_df(store.spark, rows), dates)


@pytest.fixture(params=[BRONZE, SILVER], ids=lambda layer: layer.name)
def store(request, spark, tmp_path):
    populated_store = SnapshotStore(spark, tmp_path / "layer", request.param)
    fill(populated_store, [JUNE, JULY], a=JUNE, b=JULY, c=JULY, unasked=AUGUST)
    return populated_store


def test_edge_case_text_round_trips_through_source_csv_and_bronze(spark, tmp_path):
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    rows = [
        make_ledger_row(text, tenure=text, remark=text, received_at=dst_gap_timestamp)
        for text in EDGE_CASE_REMARKS
    ]
    source_df = make_df(spark, rows)
    write_ledger_csv(source_df, tmp_path / "source")
    bronze = SnapshotStore(spark, tmp_path / "bronze", BRONZE)
    build_bronze(read_ledger_csv(spark, tmp_path / "source"), bronze, JULY)
    assert values(bronze.read()) == values(to_bronze(source_df))


@pytest.mark.parametrize("line_breaks", [False, True])
def test_single_csv_file_is_split_even_with_multiline_values(
    spark, tmp_path, configure, line_breaks
):
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    remarks = [
        text
        for text in EDGE_CASE_REMARKS
        if line_breaks or not {"\n", "\r"} & set(text)
    ]
    source_df = make_df(spark, [make_ledger_row(text, remark=text) for text in remarks])
    write_ledger_csv(source_df.coalesce(1), tmp_path / "source")
    actual_df = read_ledger_csv(spark, tmp_path / "source")
    assert actual_df.rdd.getNumPartitions() > 1
    assert values(to_bronze(actual_df)) == values(to_bronze(source_df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_reassembled_across_split_boundaries(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    rng = Random(0)
    fragments = ["a", ",", '"', "\n", "\n", "\r\n", '","', "\n" * 150]
    rows = [
        tuple("".join(rng.choices(fragments, k=3)) for _ in "xy") for _ in range(60)
    ]
    for file_index, file_rows in enumerate([rows[:40], rows[40:]]):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(
            [("x", "y"), *file_rows, ()]
        )
        (tmp_path / f"{file_index}.csv").write_bytes(
            f'{buffer.getvalue()}a 5" disk,z'.encode()
        )
    assert values(read_ledger_csv(spark, tmp_path)) == Counter(
        [*rows, *[('a 5" disk', "z")] * 2]
    )


def test_quote_in_unquoted_field_adds_no_extra_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "export.csv").write_text("x,y\n" + 'a 5" disk,z\n' * 300)
    actual_df = read_ledger_csv(spark, tmp_path)
    assert (actual_df.rdd.getNumPartitions(), values(actual_df)) == (
        4,
        {('a 5" disk', "z"): 300},
    )


def test_only_the_first_line_of_a_file_is_its_header(spark, tmp_path):
    bronze = SnapshotStore(spark, tmp_path, BRONZE)
    fill(bronze, [JULY], **{f"L{i}": JULY for i in range(500)})
    bronze.verify()
    header = ",".join(bronze.read().columns)
    Path(bronze.snapshot_path(JULY), "part-x.csv").write_text(f"x\n{header}")
    with pytest.raises(SchemaError, match="part-x"):
        bronze.verify()


@pytest.fixture
def forced_spills(spark):
    """Force hash aggregates to fall back to sorting, and sorts to spill after a few rows."""
    spill_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    fallback_key = "spark.sql.TungstenAggregate.testFallbackStartsAt"
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set(spill_key, "40")
    spark.conf.set(fallback_key, "0, 7")
    yield
    spark.conf.unset(fallback_key)
    executor_conf.remove(spill_key)


@pytest.mark.usefixtures("forced_spills")
def test_header_is_detected_when_spilling_to_disk(spark, tmp_path):
    test_only_the_first_line_of_a_file_is_its_header(spark, tmp_path)


def test_rerun_overwrites_only_requested_partition(store):
    june_mtimes = get_file_mtimes(store.snapshot_path(JUNE))
    assert fill(store, [JULY], new=JULY, unasked=JUNE) == {JULY: 1}
    assert values(store.read(), "loan_id", "snapshot_date") == {
        ("a", JUNE): 1,
        ("new", JULY): 1,
    }
    assert get_file_mtimes(store.snapshot_path(JUNE)) == june_mtimes


def test_empty_rerun_clears_partition_and_keeps_it_readable(store):
    columns = store.read().columns
    assert fill(store, [JULY]) == {JULY: 0}
    assert values(store.read(), "loan_id") == {("a",): 1}
    partition_df = store.layer.file_format.reader(store.spark).load(
        store.snapshot_path(JULY)
    )
    assert (partition_df.columns, partition_df.count()) == (columns, 0)
    store.verify()


def test_direct_partition_read_includes_snapshot_date(store):
    partition_df = store.layer.file_format.reader(store.spark).load(
        store.snapshot_path(JULY)
    )
    actual_df = partition_df.select("loan_id", col("snapshot_date").cast("date"))
    assert values(actual_df) == {("b", JULY): 1, ("c", JULY): 1}


@pytest.mark.parametrize("kept", [0, 20])
def test_read_rejects_snapshot_with_truncated_manifest(store, kept):
    snapshot_dir = Path(store.snapshot_path(JULY))
    (snapshot_dir / f".{MANIFEST_FILE}.crc").unlink()
    (snapshot_dir / MANIFEST_FILE).write_text(
        (snapshot_dir / MANIFEST_FILE).read_text()[:kept]
    )
    with pytest.raises(IncompleteSnapshotError, match="2023-07-01"):
        store.read()
    assert store.read(JUNE).count() == 1


def test_verify_detects_files_with_mismatched_schema(store):
    mismatched_df = store.read(JULY).withColumnRenamed("balance", "owed")
    store.layer.file_format.writer(mismatched_df).mode("append").save(
        store.snapshot_path(JUNE)
    )
    with pytest.raises(SchemaError, match="2023-06-01"):
        store.verify()


def test_added_column_is_null_in_older_snapshots(store):
    store.replace(
        materialize(store.read(JULY).withColumn("branch", lit("north"))), JULY
    )
    assert values(store.read(), "snapshot_date", "branch") == {
        (JUNE, None): 1,
        (JULY, "north"): 2,
    }


def test_replace_rejects_missing_required_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="label"):
        SnapshotStore(spark, tmp_path, GOLD).replace(
            make_silver_df(spark, [make_ledger_row()]), JULY
        )


def test_replace_rejects_partition_column_name_collision(spark, tmp_path):
    df = make_silver_df(spark, [make_ledger_row()]).withColumn(
        "Snapshot", lit("nightly")
    )
    with pytest.raises(SchemaError, match="partition folders"):
        SnapshotStore(spark, tmp_path, SILVER).replace(df, JULY)


def test_unwritten_store_reads_as_empty_dataframe(spark, tmp_path):
    labels_df = SnapshotStore(spark, tmp_path / "none", GOLD).read()
    assert (labels_df.schema, labels_df.count()) == (GOLD.schema, 0)


def test_filters_and_projections_are_pushed_down(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    silver = SnapshotStore(spark, tmp_path, SILVER)
    fill(silver, [JUNE, JULY], a=JUNE, b=JULY)
    predicate = (col("snapshot_date") == JULY) & (col("mob") == 6)
    plan = get_physical_plan(silver.read().filter(predicate).select("loan_id"))
    assert "= 2023-07-01)], PushedFilters: [IsNotNull(mob), EqualTo(mob,6)]" in plan
    assert "ReadSchema: struct<loan_id:string,mob:int>" in plan


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    df = make_silver_df(
        spark, [make_ledger_row(f"L{i}") for i in range(100)]
    ).repartition(2)
    silver = SnapshotStore(spark, tmp_path, SILVER)
    assert silver.replace(df.mapInArrow(fail_first_attempt, df.schema), JULY) == {
        JULY: 100
    }
    assert values(silver.read()) == values(df)
