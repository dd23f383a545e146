"""Tests for audits and analyses on a four-loan portfolio, with hand-calculated expected rows.

Days past due, by loan and customer:

                Jan  Feb      Mar      Apr
    A of C1     0    0        0        0
    B of C1     0    31       59       0
    G of C2     0    31       missing  90
    N of C3     0    unknown
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit

from loanmart.operators import (
    behaviour,
    curves,
    customers,
    label_design,
    label_monitoring,
    loan_audits,
    portfolio,
    roll_rates,
)
from loanmart.operators.features import compute_borrower_features
from loanmart.operators.labels import get_complete_definitions, label_rows
from loanmart.policy import LabelDefinition
from loanmart.schemas import DEFINITION_SCHEMA
from loanmart.sources.scratch import materialize
from tests.rows import (
    make_ledger_row,
    make_loan_history,
    make_loan_months_df,
    make_silver_df,
)

JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2023, month, 1) for month in range(1, 8))
LOAN_BOOK = [
    *make_loan_history("A", [0, 0, 0, 0]),
    *make_loan_history("B", [0, 1, 2, 0]),
    *[
        row
        for row in make_loan_history("G", [0, 1, 2, 3], customer_id="C2")
        if row["installment_num"] != "2"
    ],
    *make_loan_history("N", [0, 1], customer_id="C3", due_amt=0),
]


@pytest.fixture(scope="module")
def silver(spark):
    return materialize(make_silver_df(spark, LOAN_BOOK).coalesce(1))


@pytest.fixture(scope="module")
def months(spark):
    return materialize(make_loan_months_df(spark, LOAN_BOOK))


def assert_types_and_rows(
    df: DataFrame, expected_types: str, *expected_rows: tuple
) -> None:
    """Assert that `df` has the expected column types and, once sorted, the expected rows."""
    assert [dtype for _, dtype in df.dtypes] == expected_types.split()
    actual = [tuple(row) for row in df.orderBy(*df.columns).collect()]
    assert actual == [pytest.approx(row) for row in expected_rows]


def on(snapshot_date: date, df: DataFrame) -> DataFrame:
    return df.filter(col("snapshot_date") == snapshot_date).drop("snapshot_date")


def test_final_outcomes_exclude_immature_loans_and_do_not_flag_null_dpd(spark):
    rows = [
        make_ledger_row("bad", installment_num=10, overdue_amt=100),
        make_ledger_row("unknown days", installment_num=10, overdue_amt=100, due_amt=0),
        make_ledger_row(
            "last to count", installment_num=10, loan_start_date="2023-12-31"
        ),
        make_ledger_row("too young", installment_num=10, loan_start_date="2024-01-01"),
        make_ledger_row("no start", installment_num=10, loan_start_date=None),
        make_ledger_row("past the end", installment_num=11),
    ]
    result_df = curves.get_final_outcomes(
        curves.filter_completed_loans(make_silver_df(spark, rows))
    )
    expected = ("bad", 30, 1), ("last to count", 0, 0), ("unknown days", None, 0)
    assert_types_and_rows(
        result_df.select("loan_id", "dpd", "dpd_flag"), "string int int", *expected
    )


def test_bad_rate_curve_before_final_installment(silver):
    result_df = curves.compute_bad_rate_curve(curves.before_final(silver, final=3))
    assert_types_and_rows(result_df, "int double", (0, 0), (1, 0.5), (2, 0.5))


def test_survival_curve_counts_loans_at_risk_only_while_observed(months):
    types = "int bigint bigint bigint double"
    assert_types_and_rows(
        curves.compute_survival_curve(months),
        types,
        (1, 4, 2, 1, 0.5),
        (3, 1, 0, 1, 0.5),
    )


def test_deduplicates_label_definitions(spark, silver):
    base_df = spark.createDataFrame(
        [(1, 30, 3), (2, 0, None), (3, None, 1)], DEFINITION_SCHEMA
    )
    definitions_df = base_df.union(spark.range(10_001).select("id", lit(30), lit(1)))
    sweep_df = curves.sweep_dpd_thresholds(silver.filter("mob = 1"), definitions_df)
    assert_types_and_rows(
        sweep_df, "int int bigint bigint double", (0, 1, 4, 3, 0.75), (30, 1, 4, 2, 0.5)
    )
    assert_types_and_rows(
        label_design.compute_definition_agreement(
            silver, get_complete_definitions(definitions_df)
        ),
        "string string bigint bigint bigint bigint double",
        ("30dpd_1mob", "30dpd_3mob", 1, 1, 0, 1, 2 / 3),
    )


def test_capture_and_best_cutoffs_by_mob(months):
    assert_types_and_rows(
        label_design.compute_capture_by_mob(months, final=3),
        "int bigint bigint bigint bigint double double",
        (0, 0, 0, 1, 2, None, 0),
        (1, 1, 1, 0, 1, 0.5, 1),
        (2, 0, 1, 0, 1, 0, None),
    )
    cutoffs_df = label_design.find_best_cutoffs(months, final=3)
    assert_types_and_rows(
        cutoffs_df, "int int bigint bigint bigint", (1, 31, 3, 1, 1), (2, 59, 2, 1, 1)
    )


def test_cured_loan_is_labelled_ever_bad(months):
    assert_types_and_rows(
        on(APR, label_design.compute_ever_bad_labels(months, LabelDefinition(30, 3))),
        "string string int int date int int",
        ("A", "C1", 0, 0, None, 0, 4),
        ("B", "C1", 0, 1, FEB, 59, 4),
        ("G", "C2", 1, 1, FEB, 90, 3),
    )


def test_bad_rate_trend_includes_dates_without_labels(silver):
    assert_types_and_rows(
        label_monitoring.compute_bad_rate_trend(
            label_rows(silver, LabelDefinition(30, 1)), [JAN, FEB, MAR]
        ),
        "date bigint bigint double double double double",
        (JAN, 0, 0, None, None, None, None),
        (FEB, 4, 2, 0.5, None, None, 0.5),
        (MAR, 0, 0, None, 0.5, None, 0.5),
    )


def test_customer_in_two_segments_counts_once_in_total(spark):
    rows = [
        make_ledger_row(loan_amt=4999, overdue_amt=100),
        make_ledger_row("L2", loan_amt=5000),
    ]
    result_df = label_monitoring.compute_bad_rate_by_segment(
        make_silver_df(spark, rows)
    )
    assert_types_and_rows(
        result_df.filter("start_year = '2023' AND tenure = 'all'").drop(
            "start_year", "tenure"
        ),
        "string bigint bigint bigint double",
        ("all", 2, 1, 1, 0.5),
        ("medium", 1, 0, 1, 0),
        ("small", 1, 1, 1, 1),
    )


def test_restatement_extends_settling_time_and_can_flip_label(spark):
    rows = [
        *[
            make_ledger_row(loan_id)
            for loan_id in ("on time", "sent again", "restated")
        ],
        make_ledger_row("sent again", received_at=datetime(2023, 7, 8, 23)),
        make_ledger_row("restated", received_at=datetime(2023, 8, 1), overdue_amt=100),
    ]
    result_df = label_monitoring.compute_label_settling_time(
        make_silver_df(spark, rows)
    )
    assert_types_and_rows(
        result_df,
        "date bigint bigint bigint bigint int bigint",
        (JUL, 3, 1, 2, 2, 31, 1),
    )


def test_drift_is_measured_against_baseline_distribution(spark):
    amounts = {JUN: [1000, 9000], JUL: [1000, 9000, 9000, 9000]}
    rows = [
        make_ledger_row("L", day, loan_amt=amount)
        for day in amounts
        for amount in amounts[day]
    ]
    assert_types_and_rows(
        label_monitoring.compute_population_drift(make_silver_df(spark, rows)),
        "date string bigint double",
        (JUN, "loan_amt", 2, 0),
        (JUN, "tenure", 2, 0),
        (JUL, "loan_amt", 4, math.log(3) / 4),
        (JUL, "tenure", 4, 0),
    )


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    rows = [
        make_ledger_row(loan_id) for loan_id in ("once", "copied", "copied", "restated")
    ]
    rows.append(make_ledger_row("restated", overdue_amt=100, customer_id=None))
    result_df = on(JUL, loan_audits.find_key_conflicts(make_silver_df(spark, rows)))
    assert_types_and_rows(
        result_df.withColumn("differing_columns", array_join("differing_columns", " ")),
        "string bigint bigint string boolean",
        ("copied", 2, 1, "", False),
        ("restated", 2, 2, "customer_id overdue_amt", True),
    )


def test_missing_month_is_snapshot_gap_not_roll_forward_break(months):
    gaps_df = loan_audits.find_snapshot_gaps(months, label_mob=2)
    assert_types_and_rows(
        gaps_df, "string date date int int int boolean", ("G", MAR, MAR, 1, 1, 3, True)
    )
    breaks_df = loan_audits.find_roll_forward_breaks(months)
    assert_types_and_rows(
        breaks_df, "string date double double bigint", ("N", FEB, 0, 100, 1)
    )


def test_label_coverage_reports_reason_for_missing_label(silver):
    assert_types_and_rows(
        loan_audits.audit_label_coverage(silver, LabelDefinition(30, 2)),
        "string bigint bigint string",
        ("A", 1, 0, "good"),
        ("B", 1, 1, "bad"),
        ("G", 0, 0, "skipped"),
        ("N", 0, 0, "not_reached"),
    )


def test_days_past_due_from_payments(months):
    assert_types_and_rows(
        loan_audits.compute_dpd_from_payments(months).filter(
            "history_dpd > 0 OR NOT agrees"
        ),
        "string date date int int boolean",
        ("B", FEB, FEB, 31, 31, True),
        ("B", MAR, FEB, 59, 59, True),
        ("G", FEB, FEB, 31, 31, True),
        ("G", APR, FEB, 90, 90, True),
        ("N", FEB, None, 0, None, False),
    )


def test_portfolio_monthly_totals_and_aging_buckets(months):
    assert_types_and_rows(
        portfolio.compute_monthly_totals(months),
        "date bigint bigint bigint" + " double" * 7,
        (JAN, 4, 3, 4, 4000, 0, 0, 0, 4000, None, 0),
        (FEB, 4, 3, 0, 0, 300, 100, 300, 3900, 1 / 3, 20 / 39),
        (MAR, 2, 1, 0, 0, 200, 100, 200, 1800, 1 / 2, 10 / 18),
        (APR, 3, 2, 0, 0, 300, 400, 300, 2400, 4 / 3, 10 / 24),
    )
    assert_types_and_rows(
        on(FEB, portfolio.compute_bucket_aging(months)),
        "string bigint double double double",
        ("30-59", 2, 2000, 200, 0.5),
        ("current", 1, 900, 0, 0.25),
        ("unknown", 1, 1000, 100, 0.25),
    )


def test_missing_month_ends_arrears_spell(months):
    assert_types_and_rows(
        behaviour.find_arrears_spells(months, latest=APR),
        "string date date int int float int string",
        ("B", FEB, MAR, 1, 2, 200, 59, "cured"),
        ("G", FEB, FEB, 1, 1, 100, 31, "absent"),
        ("G", APR, APR, 2, 1, 300, 90, "open"),
        ("N", FEB, FEB, 1, 1, 100, None, "absent"),
    )


def test_trailing_window_spans_calendar_months_not_rows(months):
    result_df = on(APR, behaviour.with_trailing_behaviour(months))
    assert_types_and_rows(
        result_df.select("loan_id", *behaviour.TRAILING_COLUMNS),
        "string int int double int int",
        ("A", 3, 0, 1, 0, None),
        ("B", 3, 2, 1, 59, 1),
        ("G", 2, 2, 0, 90, 0),
    )


def test_roll_rates_and_projected_bucket_mix(months):
    assert_types_and_rows(
        roll_rates.compute_roll_rates(months, latest=APR),
        "string string bigint double double",
        ("30-59", "30-59", 1, 1000, 1 / 3),
        ("30-59", "absent", 1, 1000, 1 / 3),
        ("30-59", "current", 1, 1000, 1 / 3),
        ("current", "30-59", 2, 2000, 2 / 6),
        ("current", "current", 3, 2700, 3 / 6),
        ("current", "unknown", 1, 1000, 1 / 6),
        ("unknown", "absent", 1, 1000, 1),
    )
    assert_types_and_rows(
        roll_rates.project_bucket_mix(months, latest=APR, horizon=1).filter(
            "expected_loans > 0"
        ),
        "int string double",
        (1, "30-59", 2 / 3),
        (1, "90+", 1),
        (1, "current", 1),
        (1, "unknown", 1 / 3),
    )


def test_new_loan_default_probability_matches_historical_rate(spark):
    rows = [
        *make_loan_history("defaulted", [0, 1, 2, 3]),
        *make_loan_history("left", [0]),
        *make_loan_history("new", [0], start=APR),
    ]
    assert_types_and_rows(
        roll_rates.compute_default_probabilities(
            make_loan_months_df(spark, rows), latest=APR
        ),
        "string int string double double",
        ("defaulted", 10, "90+", 1, 1000),
        ("new", 10, "current", 0.5, 500),
    )


def test_monthly_exposure_and_top_overdue_customers(months):
    assert_types_and_rows(
        on(FEB, customers.compute_monthly_exposure(months)),
        "string bigint bigint double double int double",
        ("C1", 2, 1, 1900, 100, 31, 19 / 39),
        ("C2", 1, 1, 1000, 100, 31, 10 / 39),
        ("C3", 1, 0, 1000, 100, None, 10 / 39),
    )
    tied_df = on(FEB, customers.get_top_overdue_customers(months, count=2))
    assert_types_and_rows(
        tied_df, "int string double bigint", (1, "C1", 100, 1), (2, "C2", 100, 1)
    )


def test_cross_default_flags_good_loan_of_delinquent_customer(months):
    assert_types_and_rows(
        customers.find_cross_defaults(months),
        "string date string float bigint int string",
        ("A", FEB, "C1", 900, 1, 31, "B"),
        ("A", MAR, "C1", 800, 1, 59, "B"),
    )


def test_prior_labels_include_only_strictly_earlier_snapshots(spark):
    rows = [
        *LOAN_BOOK,
        *make_loan_history("same day", [0], start=FEB),
        *make_loan_history("later", [0], start=MAR),
    ]
    result_df = customers.prior_labels(
        make_loan_months_df(spark, rows), LabelDefinition(30, 1)
    )
    assert_types_and_rows(
        result_df.filter(col("first_snapshot") > JAN),
        "string string date bigint bigint date",
        ("later", "C1", MAR, 2, 1, FEB),
        ("same day", "C1", FEB, 0, 0, None),
    )


def test_point_in_time_features_exclude_restatements_until_received(spark):
    rows = [
        make_ledger_row("L1", JAN, received_at=datetime(2023, 1, 1, 23, 59)),
        make_ledger_row(
            "L1", JAN, received_at=datetime(2023, 2, 2), overdue_amt=100, paid_amt=0
        ),
        make_ledger_row("L2", FEB, received_at=datetime(2023, 2, 1), balance=50),
    ]
    assert_types_and_rows(
        compute_borrower_features(make_silver_df(spark, rows), [JAN, FEB, MAR, JUL]),
        "string date bigint bigint int double date double",
        ("C1", JAN, 1, 0, 0, 1, JAN, 400),
        ("C1", FEB, 2, 0, 0, 1, FEB, 50),
        ("C1", MAR, 2, 1, 31, 0.5, FEB, 50),
        ("C1", JUL, 1, 0, 0, 1, FEB, 50),
    )
