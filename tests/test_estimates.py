"""Tests that compare approximate query results with exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right

import pytest

from loanmart.operators.estimates import (
    PERCENTILES,
    find_heavy_hitter_customers,
    sample_loans,
)
from loanmart.queries import estimates
from loanmart.queries.inputs import read_silver
from loanmart.sources.tables import LEDGER
from tests.comparison import run_sql, values


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def test_approx_distinct_borrowers_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        """
        SELECT
            grain, CAST(date_trunc(grain, snapshot_date) AS DATE) AS period_start,
            [count(DISTINCT customer_id), count(DISTINCT customer_id) FILTER (bad)] AS counts
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM silver)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
        """,
        data_dir,
    )
    approx_rows = estimates.approx_distinct_borrowers(spark, data_dir).collect()
    approx_by_period = {row[:2]: row[2:] for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for row in exact_rows:
        approx_counts = approx_by_period[row["grain"], row["period_start"]]
        assert approx_counts == pytest.approx(row["counts"], rel=0.05, abs=2)
        assert (approx_counts[1] == 0) == (row["counts"][1] == 0)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    sql = "SELECT mob, list(overdue_amt) AS amounts FROM silver WHERE overdue_amt > 0 GROUP BY mob"
    amounts_by_mob = {
        row["mob"]: sorted(row["amounts"]) for row in run_sql(sql, data_dir)
    }
    quantiles = sorted(estimates.approx_overdue_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in quantiles] == [
        (mob, p) for mob in sorted(amounts_by_mob) for p in PERCENTILES
    ]
    for mob, pct, row_count, estimate in quantiles:
        assert row_count == len(amounts_by_mob[mob]) and estimate in amounts_by_mob[mob]
        assert bisect_left(amounts_by_mob[mob], estimate) <= math.ceil(
            (pct + 0.5) * row_count / 100
        )
        assert bisect_right(amounts_by_mob[mob], estimate) >= math.floor(
            (pct - 0.5) * row_count / 100
        )


def test_finds_all_heavy_hitters_despite_empty_partitions(spark, data_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sql = "SELECT customer_id, count(*) AS n FROM loan_ledger WHERE customer_id <> '' GROUP BY ALL"
    exact_counts = {row["customer_id"]: row["n"] for row in run_sql(sql, data_dir)}
    total = sum(exact_counts.values())
    heavy_hitters = find_heavy_hitter_customers(LEDGER.read(spark, data_dir)).collect()
    assert {row.customer_id for row in heavy_hitters} >= {
        c for c, n in exact_counts.items() if n >= total / 100
    }
    for customer_id, rows_estimate, total_rows in heavy_hitters:
        assert total_rows == total and exact_counts[customer_id] >= total / 200
        assert abs(rows_estimate - exact_counts[customer_id]) <= total / 400


def test_sampling_keeps_full_loan_histories_regardless_of_row_order(spark, data_dirs):
    silver_df = read_silver(spark, data_dirs["sf0.001"])
    rows_per_loan = values(silver_df, "loan_id")
    sampled_counts = values(sample_loans(silver_df), "loan_id")
    assert sampled_counts and all(
        rows_per_loan[loan_id] == count for loan_id, count in sampled_counts.items()
    )
    assert (
        values(sample_loans(silver_df.repartition(5, "balance")), "loan_id")
        == sampled_counts
    )


def test_sampled_bad_rate_curve_is_close_to_exact_curve(spark, data_dirs):
    exact_rows = run_sql(
        """
        SELECT mob, count(*) AS loan_months, avg(CAST(bad AS INTEGER)) AS bad_rate
        FROM loan_months
        WHERE loan_start_date < DATE '2024-01-01'
        GROUP BY mob
        HAVING count(DISTINCT loan_id) >= 1000
        """,
        data_dirs["sf0.01"],
    )
    curve_df = estimates.sampled_bad_rate_curve(spark, data_dirs["sf0.01"])
    approx_by_mob = {row.mob: row[1:] for row in curve_df.collect()}
    assert exact_rows
    for row in exact_rows:
        sample_size, estimate = approx_by_mob[row["mob"]]
        assert 0.05 <= sample_size / row["loan_months"] <= 0.15
        assert abs(estimate - row["bad_rate"]) <= 2.5 / math.sqrt(sample_size)
