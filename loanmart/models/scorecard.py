"""A three-feature scorecard that a credit officer can check by hand."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, explode, lit

from loanmart.models.cases import SCORING_MOB, clamp, build_default_cases
from loanmart.models.linear import LinearModel
from loanmart.policy import STANDARD_LABEL
from loanmart.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2024, 7, 1)
# Loss = mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.005
# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-6


def scorecard_features() -> dict[str, Column]:
    """Return the features, clamped and scaled so that their weights are comparable."""
    return {
        "installments_missed": clamp("installments_missed", 0, 3),
        "tenure_years": clamp("tenure", 0, 24) / 12,
        "loan_amt_10k": clamp(col("loan_amt").cast("double"), 0, 50_000) / 10_000,
    }


def fit_scorecard(cases: DataFrame) -> LinearModel | None:
    """Fit an L2-regularised logistic regression on `label`; return None if a class is missing.

    Uses Newton's method, with one aggregation over the cases per iteration. A step that would
    increase the loss is halved.
    """
    features = scorecard_features()
    bad_rate = cases.agg(avg("label")).first()[0]
    if bad_rate in (None, 0, 1):
        return None
    weights = np.array([np.log(bad_rate / (1 - bad_rate)), *[0.0] * len(features)])
    best_loss, step = np.inf, np.zeros_like(weights)
    while best_loss == np.inf or np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        loss, gradient, hessian = _loss_and_derivatives(
            cases, list(features.values()), weights - step
        )
        if loss > best_loss + 1e-12:
            step /= 2
        else:
            weights = weights - step
            best_loss = loss
            step = np.linalg.solve(hessian, gradient)
    intercept, *coefficients = (weights - step).tolist()
    return LinearModel(intercept, dict(zip(features, coefficients)))


def _loss_and_derivatives(
    cases: DataFrame, features: list[Column], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularised loss, gradient and Hessian at `weights` (intercept first)."""
    x = [f"x{i}" for i in range(len(weights))]
    # Pass the weights as one array column so Spark can reuse the generated code across iterations.
    weights_col = explode(array(lit(weights.tolist())))
    score_sql = " + ".join(f"{name} * w[{i}]" for i, name in enumerate(x))
    loss, *means = (
        cases.select("label", lit(1.0), *features, weights_col)
        .toDF("y", *x, "w")
        .selectExpr("*", f"{score_sql} AS score", f"1 / (1 + exp(-({score_sql}))) AS p")
        .selectExpr(
            "avg(log1p(exp(score)) - y * score)",
            *(f"avg((p - y) * {a})" for a in x),
            *(f"avg(p * (1 - p) * {a} * {b})" for a in x for b in x),
        )
        .first()
    )
    gradient = np.array(means[: len(x)])
    hessian = np.reshape(means[len(x) :], (len(x), len(x)))
    penalty = np.diag([0, *[2 * L2_PENALTY] * len(features)])
    return (
        loss + weights @ penalty @ weights / 2,
        gradient + penalty @ weights,
        hessian + penalty,
    )


def train_and_score(
    loan_months: DataFrame, model_path: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Fit on the cases labelled before `train_before`, save the model, and score all cases.

    Returns an empty DataFrame if no model can be fitted.
    """
    spark = loan_months.sparkSession
    cases = materialize(
        build_default_cases(
            loan_months.filter(col("mob").isin(SCORING_MOB, STANDARD_LABEL.at_mob))
        ).select(
            "loan_id",
            col("outcome_date").alias("snapshot_date"),
            (col("outcome_date") < train_before).alias("is_training"),
            "label",
            "installments_missed",
            "tenure",
            "loan_amt",
        )
    )
    if model := fit_scorecard(cases.filter("is_training")):
        model.save(spark, model_path)
        log.info("stored %s in %s", model, model_path)
        probability = LinearModel.load(spark, model_path).probability(
            scorecard_features()
        )
    else:
        log.warning("no scorecard: the training cases do not have both labels")
        cases = cases.filter(lit(False))
        probability = lit(None).cast("double")
    return cases.select(
        "loan_id",
        "snapshot_date",
        "is_training",
        "label",
        probability.alias("probability"),
    )
