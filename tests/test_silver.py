"""Example-based tests for transforming raw ledger rows into silver rows, loan-months and labels."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import DoubleType, IntegerType

from loanmart.frames import create_values_df
from loanmart.functions.inference import compatible_type_mask, narrowest_type_col
from loanmart.functions.parsing import parse_as, parse_date, parse_money
from loanmart.operators.bronze import to_bronze
from loanmart.operators.curves import compute_bad_rate_curve
from loanmart.operators.labels import label_rows, build_labels_for_definitions
from loanmart.operators.loan_months import loan_months
from loanmart.operators.silver import transform_to_silver, cast_to_declared_types
from loanmart.operators.source_audits import (
    profile_columns,
    find_rounding_differences,
    with_faulty_columns,
)
from loanmart.policy import LabelDefinition
from loanmart.queries.inputs import read_silver
from loanmart.schemas import SchemaError
from tests.comparison import values
from tests.rows import (
    make_definitions_df,
    make_df,
    make_ledger_row,
    make_loan_months_df,
    make_silver_df,
)

# Inputs (due, overdue, snapshot date), then expected (installments missed, first missed date, dpd, label).
ARREARS_CASES = {
    "paid up": (100, 0, "2023-07-01", 0, None, 0, 0),
    "exactly 30 days": (100, 100, "2023-07-01", 1, date(2023, 6, 1), 30, 1),
    "short February": (100, 100, "2023-03-01", 1, date(2023, 2, 1), 28, 0),
    "leap February": (100, 100, "2024-03-01", 1, date(2024, 2, 1), 29, 0),
    "part of an installment": (100, 250, "2023-07-01", 3, date(2023, 4, 1), 91, 1),
    "one cent": (100, 0.01, "2023-07-01", 1, date(2023, 6, 1), 30, 1),
    "32-bit amounts": (1.14, 3.42, "2023-07-01", 4, date(2023, 3, 1), 122, 1),
    "month end": (100, 100, "2023-03-31", 1, date(2023, 2, 28), 31, 1),
    "end of February": (100, 100, "2023-02-28", 1, date(2023, 1, 28), 31, 1),
    "nothing due": (0, 50, "2023-07-01", 0, None, None, 0),
    "nothing due or overdue": (0, 0, "2023-07-01", 0, None, 0, 0),
    "due missing": (None, 50, "2023-07-01", 0, None, None, 0),
    "due NaN": ("NaN", 50, "2023-07-01", 0, None, None, 0),
    "due negative": (-100, 50, "2023-07-01", 0, None, None, 0),
    "overdue missing": (100, None, "2023-07-01", 0, None, 0, 0),
    "overdue NaN": (100, "NaN", "2023-07-01", 0, None, 0, 0),
    "overdue negative": (100, -250, "2023-07-01", -2, None, 0, 0),
    "overdue infinite": (100, "Infinity", "2023-07-01", 0, None, None, 0),
    "both negative": (-100, -50, "2023-07-01", 1, date(2023, 6, 1), 0, 0),
    "beyond 32 bits": (1, 3e9, "2023-07-01", 0, None, None, 0),
    "no date": (100, 100, None, 1, None, None, 0),
}
INTEGER_CAST_CASES = {"3.7": 3, "-3.7": -3, "2.0": 2, " 4": 4, "1e2": 100}
INVALID_INTEGERS = ["9999999999", "NaN", "Infinity", "x", "12,50", " "]
JULY_FIRST_VARIANTS = [
    "2023-7-1",
    "2023-07",
    " 2023-07-01\t",
    "2023-07-01 23:59:59",
    "2023-07-01T00:00Z",
]
INVALID_DATES = ["01/07/2023", "2023-02-30", "2023-07-01x", "23-07-01", " "]


@pytest.fixture(
    params=[("true", "America/New_York"), ("false", "Pacific/Kiritimati")], ids=str
)
def any_settings(request, configure):
    ansi_enabled, time_zone = request.param
    configure(
        {
            "spark.sql.ansi.enabled": ansi_enabled,
            "spark.sql.session.timeZone": time_zone,
        }
    )


@pytest.mark.usefixtures("any_settings")
def test_arrears_and_labels(spark):
    rows = [
        make_ledger_row(name, snapshot_date, due_amt=due, overdue_amt=overdue)
        for name, (due, overdue, snapshot_date, *_) in ARREARS_CASES.items()
    ]
    silver_df = make_silver_df(spark, rows)
    labels = dict(label_rows(silver_df).select("loan_id", "label").collect())
    actual = {
        row.loan_id: (
            row.installments_missed,
            row.first_missed_date,
            row.dpd,
            labels[row.loan_id],
        )
        for row in silver_df.collect()
    }
    assert actual == {name: example[3:] for name, example in ARREARS_CASES.items()}


@pytest.mark.usefixtures("any_settings")
@pytest.mark.parametrize(
    ("column", "expected"),
    [
        ("tenure", INTEGER_CAST_CASES | dict.fromkeys(INVALID_INTEGERS)),
        (
            "loan_start_date",
            dict.fromkeys(JULY_FIRST_VARIANTS, date(2023, 7, 1))
            | dict.fromkeys(INVALID_DATES),
        ),
        (
            "balance",
            {" 2.5 ": 2.5, "1e3": 1000.0, "-Infinity": -math.inf, "12,50": None},
        ),
    ],
)
def test_unparseable_strings_cast_to_null(spark, column, expected):
    rows = [make_ledger_row(text, **{column: text}) for text in expected]
    typed_df = cast_to_declared_types(to_bronze(make_df(spark, rows)))
    assert dict(typed_df.select("loan_id", column).collect()) == expected


def test_extreme_missed_installment_count_does_not_raise(spark):
    row = make_silver_df(spark, [make_ledger_row(due_amt=1, overdue_amt=2**30)]).first()
    assert (row.installments_missed, row.first_missed_date, row.dpd) == (
        2**30,
        None,
        None,
    )


def test_fills_missing_values_only_in_numeric_columns(spark):
    missing_values = {
        "customer_id": "",
        "loan_start_date": None,
        "installment_num": None,
        "balance": "NaN",
    }
    source_df = make_df(spark, [make_ledger_row("007", **missing_values)]).withColumn(
        "late_fee", lit("n/a")
    )
    silver_df = transform_to_silver(to_bronze(source_df), {"late_fee": DoubleType()})
    row = silver_df.select("loan_id", *missing_values, "mob", "late_fee").first()
    assert tuple(row) == ("007", None, None, 0, 0.0, 0, 0.0)


def test_typed_and_string_sources_produce_same_silver_rows(spark):
    bronze_df = to_bronze(
        make_df(spark, [make_ledger_row(due_amt=1.14, overdue_amt=3.42, tenure=None)])
    )
    assert values(
        transform_to_silver(to_bronze(cast_to_declared_types(bronze_df)))
    ) == values(transform_to_silver(bronze_df))


def test_rejects_missing_or_duplicate_declared_columns(spark):
    source_df = make_df(spark, [make_ledger_row()])
    with pytest.raises(SchemaError, match="due_amt"):
        to_bronze(source_df.drop("due_amt"))
    with pytest.raises(SchemaError, match="tenure"):
        to_bronze(source_df.select("*", col("tenure").alias("Tenure")))


def test_loan_month_deduplication_keeps_latest_row_and_breaks_ties_by_greatest_value(
    spark,
):
    later = datetime(2023, 8, 1)
    rows = [
        make_ledger_row("restated", overdue_amt=300),
        make_ledger_row(
            "restated", overdue_amt=100, customer_id="new", received_at=later
        ),
        make_ledger_row("tied", overdue_amt=90, customer_id="z"),
        make_ledger_row("tied", overdue_amt=100, customer_id=None),
        make_ledger_row("tied", overdue_amt="100.0", customer_id="a"),
        make_ledger_row(None),
    ]
    actual = values(
        make_loan_months_df(spark, rows), "loan_id", "customer_id", "dpd", "row_count"
    )
    assert actual == {("restated", "new", 30, 2): 1, ("tied", "a", 30, 3): 1}


@pytest.mark.parametrize("needs", [[], ["balance"], ["mob"], ["loan_start_date"]])
def test_column_pruning_does_not_change_loan_months(spark, data_dirs, needs):
    silver_df = read_silver(spark, data_dirs["odd"])
    pruned_df = loan_months(silver_df, needs)
    assert "customer_id" not in pruned_df.columns
    assert values(pruned_df) == values(loan_months(silver_df), *pruned_df.columns)


def test_multi_definition_labels_match_union_of_single_definition_labels(
    spark, data_dirs
):
    silver_df = read_silver(spark, data_dirs["odd"])
    first = LabelDefinition(30, 6)
    second = LabelDefinition(0, 6)
    third = LabelDefinition(60, 9)
    per_definition = [
        values(label_rows(silver_df, definition))
        for definition in (first, second, third)
    ]
    combined = values(
        build_labels_for_definitions(
            silver_df, make_definitions_df(spark, first, second, third)
        )
    )
    assert combined == per_definition[0] + per_definition[1] + per_definition[2]


def test_bad_rate_curve_is_sorted_by_month_on_book(spark):
    rows = [make_ledger_row(installment_num=mob) for mob in (10, 2, None, 9, 2)]
    rows += [
        make_ledger_row(installment_num=2, overdue_amt=100, due_amt=due)
        for due in (100, 0)
    ]
    curve_df = compute_bad_rate_curve(make_silver_df(spark, rows))
    assert curve_df.collect() == [(0, 0.0), (2, 0.25), (9, 0.0), (10, 0.0)]


def test_rounding_audit_detects_float32_installment_overcount(spark):
    rows = [
        make_ledger_row("off", due_amt=1.14, overdue_amt=3.42),
        make_ledger_row(overdue_amt=300),
    ]
    audit_df = find_rounding_differences(to_bronze(make_df(spark, rows)))
    actual = values(
        audit_df, "loan_id", "installments_missed", "dpd", "exact_missed", "exact_dpd"
    )
    assert actual == {("off", 4, 122, 3, 91): 1}


def test_control_characters_are_trimmed_around_values_but_invalid_inside(spark):
    # Synthetic values, deliberately corrupted for this test.
    corrupt = {
        "tenure": "1\x016",
        "balance": "10\x000 ",
        "snapshot_date": "2023\x1f-07-01",
    }
    padded = {
        "tenure": "\x016\r\n",
        "balance": "\v100\x00",
        "snapshot_date": "\x1f2023-07-01\x01",
    }
    source_df = make_df(
        spark,
        [make_ledger_row("corrupt", **corrupt), make_ledger_row("padded", **padded)],
    )
    typed_df = cast_to_declared_types(to_bronze(source_df)).select(*corrupt)
    assert typed_df.collect() == [(None, None, None), (6, 100, date(2023, 7, 1))]
    assert [
        set(row.faulty_columns) for row in with_faulty_columns(source_df).collect()
    ] == [{*corrupt}, set()]
    unparseable_df = profile_columns(source_df).filter("unreadable_count = 1")
    assert {row.column_name for row in unparseable_df.collect()} == {*corrupt}


def test_all_parsers_trim_same_padding_characters(spark):
    padding_chars = [chr(code) for code in range(0x21)]
    other_chars = ["!", "\x85", "\xa0", "\u3000"]
    chars_df = create_values_df(spark, "around", "string", padding_chars + other_chars)

    def pad(text):
        return concat("around", lit(text), "around")

    parsed_df = chars_df.select(
        "around",
        parse_as(pad("5.99999999999999999"), IntegerType()),
        parse_as(pad("-Infinity"), DoubleType()),
        parse_money(pad("2.5")),
        parse_date(pad("2023-07")),
        narrowest_type_col(compatible_type_mask(pad("6"))),
    )
    valid_result = (5, -math.inf, 2.5, date(2023, 7, 1), "double")
    invalid_result = (*[None] * 4, "string")
    expected = dict.fromkeys(padding_chars, valid_result) | dict.fromkeys(
        other_chars, invalid_result
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_integer_cast_truncates_fraction_of_any_length(spark):
    expected = {
        "5.99999999999999999": 5,
        "-0.0000599999999999999999999e5": -5,
        "599999999999999999999e-20": 5,
        "00000000000000000000012.5": 12,
        "2147483647.9999999999999": 2147483647,
        "1234567890123456789": None,
    }
    source_df = make_df(
        spark, [make_ledger_row(text, tenure=text) for text in expected]
    )
    assert (
        dict(
            cast_to_declared_types(to_bronze(source_df))
            .select("loan_id", "tenure")
            .collect()
        )
        == expected
    )
