"""Delivered CSV files. The faulty files here are made up for the tests."""

import csv
import io
from collections import Counter
from datetime import date
from random import Random

from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from loanmart import BRONZE, SILVER, SnapshotStore
from loanmart.operators.deliveries import (
    parse_accepted_files,
    infer_column_types,
    build_validation_report,
)
from loanmart.plans.deliveries import load_into_bronze, load_into_silver
from loanmart.schemas import DECLARED_COLUMNS, DELIVERY_SCHEMA
from loanmart.sources.ledger_csv import read_delivery_folder
from loanmart.sources.tables import DELIVERIES
from tests.comparison import get_physical_plan, values
from tests.rows import CSV_HEADER, make_delivery, make_df

JULY = date(2023, 7, 1)
CSV_RECORD = "007,C1,2023-01-01,10,6,1000,100,100,0,400,2023-07-01"


def files(spark, *contents: str):
    return make_df(
        spark,
        [make_delivery(*id_and_content) for id_and_content in enumerate(contents)],
        DELIVERY_SCHEMA,
    )


def test_csv_writer_output_round_trips_using_per_file_headers(spark):
    rng, contents, expected = Random(0), [], Counter()
    for _ in range(30):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(DECLARED_COLUMNS, len(DECLARED_COLUMNS)),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for _ in range(10):
            fields = [
                "".join(rng.choices('a",\\ \t\u2028', k=n % 4)) for n in range(11)
            ]
            writer.writerow(dict(zip(DECLARED_COLUMNS, fields)))
            expected[tuple(fields)] += 1
        contents.append(buffer.getvalue())
    assert (
        values(parse_accepted_files(files(spark, *contents)), *DECLARED_COLUMNS)
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    field = '"' + 'a,""' * 100_000 + '"'
    records_df = parse_accepted_files(files(spark, f"{CSV_HEADER}\n{field},C1"))
    assert values(records_df, "loan_id", "customer_id") == {('a,"' * 100_000, "C1"): 1}


def test_malformed_file_is_reported_without_blocking_other_files(spark):
    report_df = build_validation_report(
        files(
            spark,
            f"\ufeff\n  \r\n{CSV_HEADER.upper()}",
            "",
            f'{CSV_HEADER.replace("balance", "Tenure")},"Late, Fee",\n{CSV_RECORD},1,\n\n{CSV_RECORD}',
            f'{CSV_HEADER}\n"never closed,{CSV_RECORD}',
        )
    )
    actual = {row.file_id: row[1:] for row in report_df.collect()}
    assert actual[0] == (True, [], [], [], 0, 0)
    assert actual[1] == (False, list(DECLARED_COLUMNS), [], [], 0, 0)
    assert actual[2] == (False, ["balance"], ["tenure"], ["Late, Fee"], 2, 1)
    assert actual[3][:5] == (True, [], [], [], 1)


def test_single_nonconforming_value_widens_inferred_column_type(spark):
    expected = {
        ("007", "-2147483648", ""): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", " 2"): "double",
        ("2023", "2023-07-01 00:00"): "date",
        ("1", "2023-07-01"): "string",
        ("",): "string",
    }
    contents = [
        "\n".join([CSV_HEADER, *[f"{value}," for value in column]])
        for column in expected
    ]
    inferred_df = infer_column_types(files(spark, *contents)).filter(
        col("column_name") == "loan_id"
    )
    assert [row.inferred_type for row in sorted(inferred_df.collect())] == list(
        expected.values()
    )


def test_field_filters_do_not_duplicate_split_expression(spark, data_dirs):
    records_df = parse_accepted_files(DELIVERIES.read(spark, data_dirs["odd"]))
    assert (
        get_physical_plan(records_df.filter("loan_id = 'L1' AND tenure = '10'")).count(
            "split(line"
        )
        == 1
    )


def test_rejected_files_and_undated_records_are_reported_and_not_loaded(
    spark, tmp_path
):
    (delivery_dir := tmp_path / "delivered").mkdir()
    (delivery_dir / "sound.csv").write_text(
        f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_HEADER}\n{CSV_RECORD}\n"
    )
    (delivery_dir / "renamed.csv").write_text(
        f"{CSV_HEADER.replace('due_amt', 'due')}\n{CSV_RECORD}\n"
    )
    bronze = SnapshotStore(spark, tmp_path / "bronze", BRONZE)

    report = load_into_bronze(read_delivery_folder(spark, delivery_dir), bronze, JULY)

    assert values(bronze.read(), "loan_id") == {("007",): 2}
    assert (report.loaded.undated_rows, report.rejected.row_count) == (1, 1)
    assert values(spark.read.parquet(report.rejected.path), "file_name") == {
        ("renamed.csv",): 1
    }


def test_files_with_and_without_extra_columns_share_one_silver_schema(spark, tmp_path):
    deliveries_df = files(
        spark,
        f"{CSV_HEADER}\n{CSV_RECORD}",
        f"Late_Fee,{CSV_HEADER},branch\n2.5,{CSV_RECORD},north",
    )
    silver = SnapshotStore(spark, tmp_path, SILVER)
    load_into_silver(
        deliveries_df, silver, JULY, {"branch": StringType(), "late_fee": DoubleType()}
    )
    assert values(silver.read(), "branch", "late_fee") == {
        (None, 0.0): 1,
        ("north", 2.5): 1,
    }
