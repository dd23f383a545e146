"""Tests for the models, using reference fits, holdout accuracy and injected ledger errors."""

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from loanmart.models.anomalies import rank_anomalies
from loanmart.models.backtest import QUARTERS, run_backtest
from loanmart.models.linear import LinearModel
from loanmart.models.overdue_forecast import forecast_overdue
from loanmart.models.repayment_patterns import cluster_loans
from loanmart.models.scorecard import train_and_score
from loanmart.queries.inputs import read_loan_months
from loanmart.sources.scratch import materialize
from tests.comparison import run_sql
from tests.rows import make_loan_history, make_loan_months_df

PAID_UP = [0] * 11


@pytest.fixture(scope="module")
def sample_months(spark, data_dirs):
    return materialize(read_loan_months(spark, data_dirs["sf0.01"]))


def query_cases_with_sql(
    data_dir: str, scoring_mob: int, outcome_mob: int
) -> pd.DataFrame:
    sql = f"""
        SELECT
            loan_id, early.snapshot_date AS scored_on, late.snapshot_date AS outcome_date,
            early.installments_missed, early.tenure, early.loan_amt, early.overdue_amt,
            CAST(late.bad AS INTEGER) AS label, late.overdue_amt AS final_overdue
        FROM loan_months AS early JOIN loan_months AS late USING (loan_id)
        WHERE early.mob = {scoring_mob} AND late.mob = {outcome_mob}
            AND late.snapshot_date = early.snapshot_date + INTERVAL {outcome_mob - scoring_mob} MONTH
    """
    return sort_cases(pd.DataFrame(run_sql(sql, data_dir)))


def sort_cases(cases: pd.DataFrame) -> pd.DataFrame:
    return cases.sort_values(list(cases.columns[:2]), ignore_index=True)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def mse(predicted, actual) -> float:
    return float(((predicted - actual) ** 2).mean())


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_scorecard_matches_newton_method_reference_fit(
    spark, data_dirs, tmp_path, tables
):
    cases = query_cases_with_sql(data_dirs[tables], 3, 6)
    train_mask = (cases.outcome_date < date(2024, 7, 1)).to_numpy()
    design_matrix = np.column_stack(
        [
            np.ones(len(cases)),
            cases.installments_missed.clip(0, 3),
            cases.tenure.clip(0, 24) / 12,
            cases.loan_amt.clip(0, 50_000) / 10_000,
        ]
    )
    x = design_matrix[train_mask]
    y = cases.label[train_mask]
    l2_penalty = np.diag([0, 0.01, 0.01, 0.01])
    weights = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(x) + l2_penalty @ weights
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(x) + l2_penalty, gradient
        )

    scores = sort_cases(
        train_and_score(read_loan_months(spark, data_dirs[tables]), tmp_path).toPandas()
    )

    assert scores.snapshot_date.tolist() == cases.outcome_date.tolist()
    assert scores.label.tolist() == cases.label.tolist()
    assert scores.is_training.tolist() == train_mask.tolist()
    np.testing.assert_allclose(
        scores.probability, 1 / (1 + np.exp(-design_matrix @ weights)), rtol=1e-7
    )
    saved_model = LinearModel.load(spark, tmp_path)
    np.testing.assert_allclose(
        [saved_model.intercept, *saved_model.weights.values()], weights, atol=1e-6
    )


def test_backtest_meets_baselines_and_reports_quarterly_metrics(
    spark, data_dirs, sample_months, tmp_path
):
    all_cases = query_cases_with_sql(data_dirs["sf0.01"], 3, 6)
    cases = sort_cases(all_cases[all_cases.scored_on >= QUARTERS[0]])
    quarters = cases.scored_on.map(lambda day: QUARTERS[(day.month - 1) // 3])
    train_labels = {
        quarter: all_cases.label[all_cases.outcome_date < quarter]
        for quarter in QUARTERS
    }

    backtest = run_backtest(sample_months, tmp_path)

    scores = sort_cases(backtest.scores.toPandas())
    case_columns = ["loan_id", "scored_on", "label"]
    assert scores[case_columns].values.tolist() == cases[case_columns].values.tolist()
    assert scores.training_cases.tolist() == [
        len(train_labels[quarter]) for quarter in quarters
    ]
    base_rates = quarters.map(lambda quarter: train_labels[quarter].mean())
    assert mse(scores.probability, cases.label) < mse(base_rates, cases.label)
    baseline_auc = compute_roc_auc(cases.label, cases.installments_missed)
    assert compute_roc_auc(cases.label, scores.probability) >= baseline_auc - 0.02
    assert [metrics.quarter for metrics in backtest.quality] == sorted(set(quarters))
    for metrics in backtest.quality:
        quarter_scores = scores[quarters == metrics.quarter]
        assert metrics.auc == pytest.approx(
            compute_roc_auc(quarter_scores.label, quarter_scores.probability), abs=0.005
        )
        assert metrics.mse == pytest.approx(
            mse(quarter_scores.probability, quarter_scores.label)
        )
        assert LinearModel.load(spark, tmp_path / str(metrics.quarter)).weights


def test_future_data_does_not_leak_into_quarter_start_scores(sample_months, tmp_path):
    quarter_start = QUARTERS[1]
    is_observed = col("snapshot_date") <= quarter_start
    perturbed_df = sample_months.withColumns(
        {
            column: when(is_observed, col(column)).otherwise(99)
            for column in ("installments_missed", "dpd", "due_amt", "loan_amt")
        }
    )
    original_scores, perturbed_scores = (
        sort_cases(
            run_backtest(
                loan_months_df, tmp_path / name, [quarter_start]
            ).scores.toPandas()
        )
        for name, loan_months_df in {
            "as_it_came": sample_months,
            "otherwise": perturbed_df,
        }.items()
    )
    start_mask = original_scores.scored_on == quarter_start
    assert (
        original_scores.label[start_mask].mean()
        < perturbed_scores.label[start_mask].mean()
    )
    np.testing.assert_allclose(
        original_scores.probability[start_mask],
        perturbed_scores.probability[start_mask],
    )


def test_overdue_forecast_beats_both_baselines_on_holdout(spark, data_dirs, tmp_path):
    cases = query_cases_with_sql(data_dirs["sf0.1"], 6, 10)
    holdout_mask = cases.scored_on >= date(2024, 1, 1)
    actual = cases.final_overdue[holdout_mask]

    result = forecast_overdue(read_loan_months(spark, data_dirs["sf0.1"]), tmp_path)

    forecasts = sort_cases(result.forecasts.toPandas())
    assert forecasts.actual_overdue.tolist() == cases.final_overdue.tolist()
    assert forecasts.is_training.tolist() == (~holdout_mask).tolist()
    assert forecasts.predicted_overdue.between(0, np.inf, inclusive="left").all()
    errors = [
        mse(forecasts.predicted_overdue[holdout_mask], actual),
        mse(cases.final_overdue[~holdout_mask].mean(), actual),
        mse(cases.overdue_amt[holdout_mask], actual),
    ]
    assert errors[0] < min(errors[1:])
    assert result.held_out == pytest.approx([holdout_mask.sum(), *errors])
    assert LinearModel.load(spark, tmp_path).weights


def test_portfolio_without_bad_loans_yields_no_default_model_and_zero_forecasts(
    spark, tmp_path
):
    loan_months_df = make_loan_months_df(
        spark,
        make_loan_history("old", PAID_UP)
        + make_loan_history("new", PAID_UP, date(2024, 1, 1)),
    )
    assert train_and_score(loan_months_df, tmp_path / "scorecard").collect() == []
    scores_df = run_backtest(loan_months_df, tmp_path / "backtest").scores
    assert scores_df.collect() == [("new", date(2024, 4, 1), 0, 1, None)]
    forecasts_df = forecast_overdue(loan_months_df, tmp_path / "forecast").forecasts
    assert [row.predicted_overdue for row in forecasts_df.collect()] == [0.0, 0.0]


def test_forecasts_are_finite_for_infinite_amounts(spark, tmp_path):
    rows = make_loan_history("sound", PAID_UP) + make_loan_history("late", range(11))
    rows += make_loan_history(
        "garbled", PAID_UP, due_amt="Infinity", overdue_amt="Infinity"
    )
    forecasts = forecast_overdue(
        make_loan_months_df(spark, rows), tmp_path
    ).forecasts.toPandas()
    assert np.isfinite(forecasts.predicted_overdue).tolist() == [True] * 3


def test_forecast_is_null_without_training_data(spark, tmp_path):
    result = forecast_overdue(
        make_loan_months_df(spark, make_loan_history("new", PAID_UP, date(2024, 1, 1))),
        tmp_path,
    )
    assert result.forecasts.collect() == [("new", date(2024, 7, 1), False, 0.0, None)]


def test_clustering_converges_and_is_no_worse_than_last_month_baseline(
    spark, data_dirs, sample_months, tmp_path
):
    sql = """
        SELECT loan_id, list(missed ORDER BY mob) AS path
        FROM (
            SELECT loan_id, mob, arg_max(installments_missed, snapshot_date) AS missed
            FROM loan_months WHERE mob BETWEEN 1 AND 6 GROUP BY ALL
        )
        GROUP BY loan_id HAVING count(*) = 6
    """
    expected = {
        row["loan_id"]: row["path"] for row in run_sql(sql, data_dirs["sf0.01"])
    }

    loans = cluster_loans(sample_months, tmp_path / "clusters").toPandas()

    paths = pd.DataFrame(loans.missed_path.tolist())
    assert sorted(loans.loan_id) == sorted(expected)
    np.testing.assert_equal(
        paths.values, np.clip(loans.loan_id.map(expected).tolist(), 0, 6)
    )
    centroids = paths.groupby(loans.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((paths.values[:, None] - centroids.values) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        loans.squared_distance, distances[loans.index, loans.cluster_no]
    )
    np.testing.assert_allclose(loans.squared_distance, distances.min(axis=1))
    baseline_residuals = paths - paths.groupby(paths[5].clip(upper=4)).transform("mean")
    assert loans.squared_distance.sum() <= (baseline_residuals.values**2).sum()
    saved_clusters = sorted(spark.read.parquet(str(tmp_path / "clusters")).collect())
    assert [row.loan_count for row in saved_clusters] == np.bincount(
        loans.cluster_no
    ).tolist()
    np.testing.assert_allclose([row.mean_path for row in saved_clusters], centroids)


@pytest.mark.parametrize(("path_count", "cluster_count"), [(3, 3), (6, 5)])
def test_paths_with_same_final_value_leave_no_empty_clusters(
    spark, tmp_path, path_count, cluster_count
):
    histories = [
        [int(mob == late_mob) for mob in range(7)] for late_mob in range(path_count)
    ] * 2
    rows = [
        row
        for n, missed in enumerate(histories)
        for row in make_loan_history(f"L{n}", missed)
    ]
    loans = cluster_loans(
        make_loan_months_df(spark, rows), tmp_path / "clusters"
    ).collect()
    assert {row.cluster_no for row in loans} == set(range(cluster_count))
    assert (
        len({(tuple(row.missed_path), row.cluster_no) for row in loans}) == path_count
    )


def test_injected_booking_errors_outrank_normal_arrears_and_early_repayment(
    spark, tmp_path
):
    rng = Random(0)
    histories = [
        PAID_UP,
        PAID_UP,
        [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9],
        [0, 1, 2, 0, 0, 1, 1, 0],
    ]
    rows = [
        row
        for n in range(100)
        for row in make_loan_history(f"L{n}", rng.choice(histories))
    ]
    rows += make_loan_history("mid-month start", PAID_UP, loan_start_date="2022-12-20")
    rows += make_loan_history("paid off early", PAID_UP[:4])
    rows[-1] |= {"paid_amt": "800", "balance": "0"}
    # Synthetic booking errors. Every value parses, so type validation would not catch them.
    errors = {
        "decimal point": {"due_amt": "10000"},
        "swapped columns": {"overdue_amt": "500", "balance": "0"},
        "wrong sign": {"paid_amt": "-100"},
        "wrong year": {"loan_start_date": "2013-01-01"},
    }
    for loan_id, overrides in errors.items():
        history = make_loan_history(loan_id, PAID_UP)
        history[5] |= overrides
        rows += history

    ranked = rank_anomalies(
        make_loan_months_df(spark, rows), tmp_path / "model"
    ).collect()

    assert len(ranked) == len(rows)
    assert {row.loan_id for row in ranked if row.anomaly_score > 0} == set(errors)
    error_month_rows = {
        row.loan_id: row for row in ranked if row.snapshot_date == date(2023, 6, 1)
    }
    assert all(error_month_rows[loan_id].review_rank <= 5 for loan_id in errors)
    assert error_month_rows["decimal point"].main_reason == "due_against_schedule"
    assert error_month_rows["wrong year"].main_reason == "mob_against_start_date"
    scores = np.array([row.anomaly_score for row in ranked])
    assert [row.review_rank for row in ranked] == [
        (scores > score).sum() + 1 for score in scores
    ]


def test_errors_on_loans_with_unparseable_terms_outrank_normal_arrears(spark, tmp_path):
    rows = [
        row
        for n in range(60)
        for row in make_loan_history(f"L{n}", [PAID_UP, range(11)][n % 2])
    ]
    # Synthetic booking errors.
    outlier_amounts = {
        "due_amt": "9999999",
        "paid_amt": "-77777",
        "balance": "-5000000",
    }
    for invalid_columns in (["loan_amt"], ["tenure"], ["loan_amt", "tenure"]):
        history = make_loan_history(
            " ".join(invalid_columns), PAID_UP, **dict.fromkeys(invalid_columns, "n/a")
        )
        history[5] |= outlier_amounts
        rows += history

    ranked_df = rank_anomalies(make_loan_months_df(spark, rows), tmp_path / "model")

    top_anomalies = (
        ranked_df.where("review_rank <= 3").select("loan_id", "snapshot_date").collect()
    )
    assert sorted(top_anomalies) == [
        (n, date(2023, 6, 1)) for n in ("loan_amt", "loan_amt tenure", "tenure")
    ]
