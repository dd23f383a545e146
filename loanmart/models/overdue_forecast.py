"""Forecast a loan's overdue amount at its final installment, as of month 6 on book."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from loanmart.models.cases import clamp, with_outcome
from loanmart.models.linear import LinearModel
from loanmart.operators.behaviour import with_trailing_behaviour
from loanmart.policy import FINAL_MOB, STANDARD_LABEL
from loanmart.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2024, 1, 1)
FORECAST_MOB = STANDARD_LABEL.at_mob


@dataclass(frozen=True)
class OverdueForecast:
    """Forecasts for all cases and error metrics on the holdout set."""

    forecasts: DataFrame
    held_out: Row


def forecast_features() -> dict[str, Column]:
    """Return the current overdue amount and the amount not yet due, split by repayment status.

    Each `upcoming_if_*` coefficient estimates the fraction left unpaid by loans with that status.
    """
    missed = col("installments_missed")
    is_paying = col("paid_amt") > 0
    status = (
        when((missed <= 0) & col("months_since_bad").isNull(), "clean")
        .when(missed <= 0, "recovered")
        .when(is_paying, "paying")
        .when(missed <= 2, "slipping")
        .otherwise("stopped")
    )
    installments_left = clamp("tenure", FORECAST_MOB, FINAL_MOB) - FORECAST_MOB
    overdue = _sanitize_amount("overdue_amt")
    upcoming = _sanitize_amount("due_amt") * installments_left
    return {"overdue": overdue} | {
        f"upcoming_if_{name}": when(status == name, upcoming).otherwise(0.0)
        for name in ("clean", "recovered", "paying", "slipping", "stopped")
    }


def forecast_overdue(
    loan_months: DataFrame, model_path: str, train_before: date = TRAIN_BEFORE
) -> OverdueForecast:
    """Fit a ridge regression on the cases before `train_before`, save it, and forecast all cases.

    If there are no training cases, no model is fitted and the forecasts are null.
    """
    features = forecast_features()
    actual = col("actual_overdue")
    history = with_trailing_behaviour(loan_months)
    cases = materialize(
        with_outcome(
            history, FORECAST_MOB, FINAL_MOB, actual_overdue=col("overdue_amt")
        ).select(
            "loan_id",
            "snapshot_date",
            (col("snapshot_date") < train_before).alias("is_training"),
            actual,
            "overdue_amt",
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    feature_cols = {name: col(name) for name in features}
    training_data = cases.filter(col("is_training") & (F.abs(actual) < math.inf))
    training_mean = training_data.agg(avg(actual)).first()[0]
    predicted = lit(None).cast("double")
    if training_mean is not None:
        # Errors grow with exposure, so weight by its inverse to stop large loans dominating.
        weight = 1 / greatest(sum(feature_cols.values()), lit(1.0))
        # The normal equation solver needs only one pass over the data.
        estimator = LinearRegression(solver="normal", regParam=1.0)
        model = LinearModel.fit(
            estimator, training_data, feature_cols, "actual_overdue", weight
        )
        model.save(loan_months.sparkSession, model_path)
        predicted = greatest(model.score(feature_cols), lit(0.0))

    def mse(prediction: Column) -> Column:
        return avg((prediction.cast("double") - actual) ** 2)

    holdout_metrics = (
        cases.filter(~col("is_training"))
        .agg(
            count("*").alias("cases"),
            mse(predicted).alias("mse"),
            mse(lit(training_mean)).alias("training_mean_mse"),
            mse(col("overdue_amt")).alias("unchanged_mse"),
        )
        .first()
    )
    log.info("overdue forecast on held-out cases: %s", holdout_metrics.asDict())
    forecasts = cases.select(
        "loan_id",
        "snapshot_date",
        "is_training",
        actual,
        predicted.alias("predicted_overdue"),
    )
    return OverdueForecast(forecasts, holdout_metrics)


def _sanitize_amount(col_name: str) -> Column:
    """Return the amount, replacing nulls and booking errors (negative or non-finite) with 0."""
    amount = col(col_name).cast("double")
    return when((amount > 0) & (amount < math.inf), amount).otherwise(0.0)
