"""Queries that train models on the ledger, save them and score the ledger with them."""

from pyspark.sql import DataFrame, SparkSession

from loanmart.models.anomalies import rank_anomalies
from loanmart.models.backtest import run_backtest
from loanmart.models.overdue_forecast import forecast_overdue
from loanmart.models.repayment_patterns import cluster_loans
from loanmart.models.scorecard import train_and_score
from loanmart.queries.inputs import read_loan_months
from loanmart.sources.scratch import scratch_folder


def default_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every case at MOB 3 with a simple scorecard that predicts the MOB 6 label."""
    loan_months = read_loan_months(spark, data_dir, needs=["mob", "loan_amt", "tenure"])
    return train_and_score(loan_months, _model_path(spark))


def default_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 2024 case with a model trained only on labels known before its quarter."""
    loan_months = read_loan_months(
        spark, data_dir, needs=["mob", "paid_amt", "loan_amt", "tenure"]
    )
    return run_backtest(loan_months, _model_path(spark)).scores


def final_overdue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MOB 6 forecast and the actual overdue amount at the tenth installment."""
    loan_months = read_loan_months(spark, data_dir, needs=["mob", "paid_amt", "tenure"])
    return forecast_overdue(loan_months, _model_path(spark)).forecasts


def repayment_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loans into five clusters by their arrears pattern over the first six months."""
    return cluster_loans(
        read_loan_months(spark, data_dir, needs=["mob"]), _model_path(spark)
    )


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loan-months for review by anomaly score, with the main reason for each."""
    return rank_anomalies(read_loan_months(spark, data_dir), _model_path(spark))


def _model_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark)}/model"
