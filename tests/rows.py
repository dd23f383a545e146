"""Helpers for building small test ledgers. All loans, customers and amounts are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanmart.operators.bronze import to_bronze
from loanmart.operators.labels import get_complete_definitions
from loanmart.operators.loan_months import loan_months
from loanmart.operators.silver import transform_to_silver
from loanmart.policy import LabelDefinition
from loanmart.schemas import DECLARED_COLUMNS, DEFINITION_SCHEMA, LEDGER_SCHEMA
from loanmart.sources.tables import INPUT_TABLES

INSTALLMENT = 100
CSV_HEADER = ",".join(DECLARED_COLUMNS)


def make_ledger_row(loan_id="L1", snapshot_date="2023-07-01", **overrides) -> dict:
    """Build a ledger row for a loan with no arrears at month 6, then apply `overrides`.

    Non-null values in the declared columns are converted to strings.
    """
    row = {
        "loan_id": loan_id,
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": 10,
        "installment_num": 6,
        "loan_amt": 10 * INSTALLMENT,
        "due_amt": INSTALLMENT,
        "paid_amt": INSTALLMENT,
        "overdue_amt": 0,
        "balance": 4 * INSTALLMENT,
        "snapshot_date": snapshot_date,
        "remark": None,
        "received_at": datetime(2023, 7, 1, 9),
    } | overrides
    return row | {
        name: str(row[name]) for name in DECLARED_COLUMNS if row[name] is not None
    }


def make_loan_history(
    loan_id: str, arrears: Sequence[int], start=date(2023, 1, 1), **overrides
) -> list[dict]:
    """Build a consistent loan history from month 0, given each month's overdue installment count."""
    rows = []
    for mob, (prev_arrears, curr_arrears) in enumerate(zip([0, *arrears], arrears)):
        year, month = divmod(start.year * 12 + start.month - 1 + mob, 12)
        due = INSTALLMENT if 1 <= mob <= 10 else 0
        month_values = {
            "loan_start_date": start,
            "installment_num": mob,
            "due_amt": due,
            "paid_amt": due + (prev_arrears - curr_arrears) * INSTALLMENT,
            "overdue_amt": curr_arrears * INSTALLMENT,
            "balance": (max(10 - mob, 0) + curr_arrears) * INSTALLMENT,
            "received_at": datetime(year, month + 1, 1, 9),
        }
        rows.append(
            make_ledger_row(
                loan_id, date(year, month + 1, 1), **month_values | overrides
            )
        )
    return rows


def make_correction(change_id: int, kind="upsert", day=1, **overrides) -> dict:
    """Build a correction record posted on the given day of January 2025."""
    metadata = {
        "change_id": change_id,
        "changed_at": datetime(2025, 1, day),
        "change_kind": kind,
    }
    return make_ledger_row(**overrides) | metadata


def make_delivery(file_id: int, csv_text: str) -> dict:
    metadata = {"file_id": file_id, "file_name": f"extract-{file_id}.csv"}
    return metadata | {"received_at": datetime(2024, 1, 1), "csv_text": csv_text}


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], schema=LEDGER_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_silver_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return transform_to_silver(to_bronze(make_df(spark, rows)))


def make_loan_months_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return loan_months(make_silver_df(spark, rows))


def make_definitions_df(
    spark: SparkSession, *definitions: LabelDefinition
) -> DataFrame:
    return get_complete_definitions(
        make_df(
            spark, [vars(definition) for definition in definitions], DEFINITION_SCHEMA
        )
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write all input tables to `output_dir` as Parquet; omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)
