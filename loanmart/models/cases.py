"""Training cases that pair a loan's data in an observation month with its later outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from loanmart.functions.arrears import bad_flag
from loanmart.operators.loan_months import ordered_loan_window
from loanmart.policy import STANDARD_LABEL, LabelDefinition

# The month on book in which default models score a loan.
SCORING_MOB = 3


def with_outcome(
    loan_months: DataFrame, at_mob: int, outcome_mob: int, **outcome_cols: Column
) -> DataFrame:
    """Return the loan-months at `at_mob` whose loan reaches `outcome_mob` on schedule.

    Adds `outcome_date` and `outcome_cols`, both evaluated in the outcome month.
    All other months are filtered out first to avoid sorting them in the window.
    """
    horizon = outcome_mob - at_mob
    fields = {"outcome_date": col("snapshot_date"), **outcome_cols}
    outcome = when(
        col("mob") == outcome_mob, struct(*[v.alias(n) for n, v in fields.items()])
    )
    return (
        loan_months.filter(col("mob").isin(at_mob, outcome_mob))
        .withColumn(
            "later",
            F.max(outcome).over(ordered_loan_window().rangeBetween(horizon, horizon)),
        )
        .filter((col("mob") == at_mob) & col("later").isNotNull())
        .select(*loan_months.columns, "later.*")
    )


def build_default_cases(
    loan_months: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return loans in the scoring month with their eventual default `label`."""
    return with_outcome(
        loan_months, SCORING_MOB, definition.at_mob, label=bad_flag(definition.min_dpd)
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`]. Null maps to `low`."""
    return least(greatest(value, lit(low)), lit(high))
