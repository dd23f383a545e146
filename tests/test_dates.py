"""Tests for date argument parsing and monthly date ranges."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanmart.dates import as_date, as_dates, month_starts
from loanmart.operators.requests import (
    get_invalid_requests,
    expand_requests_to_snapshots,
)
from loanmart.schemas import REQUEST_SCHEMA
from tests.comparison import values
from tests.rows import make_df

MALFORMED_DATES = [
    "",
    "2023-02-30",
    "01/07/2023",
    "2023-07",
    "20230701",
    " 2023-07-01",
    "2023-07-01\n",
]
DATE_RANGE_CASES = {
    ("2023-01-15", "2023-03-31"): ["2023-01-01", "2023-02-01", "2023-03-01"],
    ("2023-12-31", "2024-1-1"): ["2023-12-01", "2024-01-01"],
    ("2024-05-20", "2024-05-07"): ["2024-05-01"],
    ("2024-02-01", "2024-01-31"): [],
}


@pytest.mark.parametrize("text", [*MALFORMED_DATES, None])
def test_as_date_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="is not a"):
        as_date(text)


def test_as_dates_sorts_and_deduplicates_mixed_input_types():
    input_dates = ["2023-7-1", datetime(2023, 7, 1, 23), date(2023, 1, 1)]
    assert as_dates(input_dates) == [date(2023, 1, 1), date(2023, 7, 1)]
    assert as_dates("2023-07-01") == [date(2023, 7, 1)]


@pytest.mark.parametrize(("bounds", "expected"), DATE_RANGE_CASES.items())
def test_month_starts_includes_start_and_end_months(bounds, expected):
    assert month_starts(*bounds) == as_dates(expected)


@given(*[st.dates(date(2020, 1, 1), date(2026, 12, 31))] * 2)
def test_month_starts_returns_first_day_of_each_month_in_range(start, end):
    days = map(
        date.fromordinal, range(start.replace(day=1).toordinal(), end.toordinal() + 1)
    )
    assert month_starts(start, end) == [day for day in days if day.day == 1]


def test_expands_requests_to_month_starts_and_reports_invalid_requests(spark):
    ranges = [
        *DATE_RANGE_CASES,
        *[(text, "2024-01-01") for text in MALFORMED_DATES],
        ("2024-01-01", None),
    ]
    rows = [
        dict(zip(REQUEST_SCHEMA.names, (n, *bounds))) for n, bounds in enumerate(ranges)
    ]
    requests_df = make_df(spark, rows, REQUEST_SCHEMA)

    expected = [
        (n, as_date(day))
        for n, days in enumerate(DATE_RANGE_CASES.values())
        for day in days
    ]
    assert (
        sorted(values(expand_requests_to_snapshots(requests_df)).elements()) == expected
    )
    invalid_ids = values(get_invalid_requests(requests_df), "request_id")
    assert sorted(invalid_ids) == [
        (n,) for n in range(len(DATE_RANGE_CASES), len(ranges))
    ]
