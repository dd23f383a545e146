"""Walk-forward backtest of a default model, trained only on data available before each quarter."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    struct,
    trunc,
    try_divide,
    when,
)

from loanmart.models.cases import clamp, build_default_cases
from loanmart.models.linear import LinearModel
from loanmart.operators.behaviour import with_trailing_behaviour
from loanmart.session import run_in_parallel
from loanmart.sources.scratch import materialize

log = logging.getLogger(__name__)

QUARTERS = tuple(date(2024, month, 1) for month in (1, 4, 7, 10))
# Probabilities that are equal when rounded to this many decimal places count as ties for ROC AUC.
_RANKING_DECIMALS = 5


@dataclass(frozen=True)
class BacktestResult:
    """The scored cases and one row of evaluation metrics per quarter."""

    scores: DataFrame
    quality: list[Row]


def backtest_features() -> dict[str, Column]:
    """Return arrears, recent payment and loan term features at scoring time, scaled to [0, 1]."""
    missed = col("installments_missed")
    return {
        "missed_one": (missed >= 1).cast("double"),
        "missed_two": (missed >= 2).cast("double"),
        "missed_three": (missed >= 3).cast("double"),
        "paid_nothing": ((missed >= 1) & (col("paid_amt") <= 0)).cast("double"),
        "short_payment_share": col("short_payments_3m") / col("months_seen_3m"),
        "tenure": clamp("tenure", 0, 24) / 24,
        "loan_size": log10(clamp("loan_amt", 500, 50_000) / 500) / 2,
    }


def run_backtest(
    loan_months: DataFrame, model_path: str, quarters: Sequence[date] = QUARTERS
) -> BacktestResult:
    """Fit a model per quarter on the labels known before it, and score that quarter's cases.

    `quarters` holds quarter start dates. Each model is saved to `<model_path>/<start date>`.
    A quarter whose training data lacks either class gets no model and null probabilities.
    """
    spark = loan_months.sparkSession
    features = backtest_features()
    cases = materialize(
        build_default_cases(with_trailing_behaviour(loan_months)).select(
            "loan_id",
            col("snapshot_date").alias("scored_on"),
            "outcome_date",
            "label",
            *[expr.alias(name) for name, expr in features.items()],
        )
    )
    feature_cols = {name: col(name) for name in features}
    labels_by_date = (
        cases.groupBy("outcome_date").agg(F.count("*"), F.sum("label")).collect()
    )

    def forecast_quarter(quarter: date) -> Column:
        prior_counts = [
            (count, bad) for day, count, bad in labels_by_date if day < quarter
        ]
        num_cases = sum(count for count, _ in prior_counts)
        num_bad = sum(bad for _, bad in prior_counts)
        probability = base_rate = lit(None).cast("double")
        if 0 < num_bad < num_cases:
            training_data = cases.filter(col("outcome_date") < quarter)
            estimator = LogisticRegression(
                regParam=0.002, standardization=False, tol=1e-4
            )
            model = LinearModel.fit(estimator, training_data, feature_cols, "label")
            model.save(spark, f"{model_path}/{quarter}")
            probability = model.probability(feature_cols)
            base_rate = lit(num_bad / num_cases)
        forecast = struct(
            lit(num_cases).cast("bigint").alias("training_cases"),
            probability.alias("probability"),
            base_rate.alias("base_rate"),
        )
        return when(col("quarter") == quarter, forecast)

    scored = (
        cases.withColumn("quarter", trunc("scored_on", "quarter"))
        .filter(col("quarter").isin(list(quarters)))
        .withColumn(
            "forecast", coalesce(*run_in_parallel(spark, forecast_quarter, quarters))
        )
        .select("loan_id", "scored_on", "label", "forecast.*", "quarter")
    )
    quarterly_metrics = sorted(evaluate_by_quarter(scored).collect())
    for metrics in quarterly_metrics:
        log.info("backtest: %s", metrics.asDict())
    return BacktestResult(scored.drop("base_rate", "quarter"), quarterly_metrics)


def evaluate_by_quarter(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, model MSE and baseline MSE (predicting the training bad rate) per quarter.

    Cases are pre-aggregated by rounded probability to bound the size of each window partition.
    """
    label = col("label")
    bads = col("bads")
    goods = col("goods")
    score_buckets = (
        scored.filter(col("probability").isNotNull())
        .groupBy("quarter", F.round("probability", _RANKING_DECIMALS).alias("grade"))
        .agg(
            F.sum(label).cast("double").alias("bads"),
            F.sum(1 - label).cast("double").alias("goods"),
            F.sum((col("probability") - label) ** 2).alias("model_error"),
            F.sum((col("base_rate") - label) ** 2).alias("base_error"),
        )
    )
    goods_below = (
        F.sum(goods).over(Window.partitionBy("quarter").orderBy("grade")) - goods / 2
    )
    case_count = F.sum(bads + goods)
    return (
        score_buckets.withColumn("right_pairs", bads * goods_below)
        .groupBy("quarter")
        .agg(
            case_count.cast("bigint").alias("cases"),
            try_divide(F.sum("right_pairs"), F.sum(bads) * F.sum(goods)).alias("auc"),
            (F.sum("model_error") / case_count).alias("mse"),
            (F.sum("base_error") / case_count).alias("base_rate_mse"),
        )
    )
