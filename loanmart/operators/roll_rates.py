"""Roll rates between days-past-due buckets, and the forecasts derived from them.

The transitions form a seven-state Markov chain. Only counting them scales with portfolio size;
the chain itself is then solved on one small nested map, `flows[from][to]`, per row.
"""

from collections.abc import Callable
from datetime import date
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    sequence,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from loanmart.functions.arrears import BUCKETS, dpd_bucket
from loanmart.operators.loan_months import next_month_value
from loanmart.policy import LATEST_SNAPSHOT
from loanmart.sources.scratch import materialize

ABSENT = "absent"
DEFAULTED = "90+"
STATES = (*BUCKETS, ABSENT)


def compute_roll_rates(
    loan_months_df: DataFrame, latest: date = LATEST_SNAPSHOT
) -> DataFrame:
    """Compute the count, balance and rate of monthly transitions from each bucket to each state."""
    transitions_df = (
        _with_transitions(loan_months_df)
        .filter(col("snapshot_date") < latest)
        .groupBy("from_bucket", "to_bucket")
        .agg(F.count("*").alias("move_count"), F.sum("balance").alias("balance_total"))
    )
    from_bucket_total = F.sum("move_count").over(Window.partitionBy("from_bucket"))
    return transitions_df.withColumn("roll_rate", col("move_count") / from_bucket_total)


def project_bucket_mix(
    loan_months_df: DataFrame, latest: date = LATEST_SNAPSHOT, horizon: int = 12
) -> DataFrame:
    """Project the latest snapshot's expected loan counts by state for each of `horizon` months."""
    chain_df = _build_markov_chains(loan_months_df, latest)
    flows = col("flows")

    def transition_probability(origin: Column, target: Column) -> Column:
        # Treat a state with no observed outgoing transitions as absorbing.
        observed_rate = try_divide(
            flows[origin][target], _sum_map_values(flows[origin])
        )
        return coalesce(observed_rate, (origin == target).cast("double"))

    def advance_one_month(bucket_mix: Column, _: Column) -> Column:
        return _build_state_map(
            lambda target: _sum_map_values(
                transform_values(
                    bucket_mix,
                    lambda origin, count: count
                    * transition_probability(origin, target),
                )
            )
        )

    bucket_mix = aggregate(
        sequence(lit(1), "months_ahead"), col("book"), advance_one_month
    )
    return chain_df.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon)))
    ).select("months_ahead", explode(bucket_mix).alias("bucket", "expected_loans"))


def compute_default_probabilities(
    loan_months_df: DataFrame, latest: date = LATEST_SNAPSHOT
) -> DataFrame:
    """Compute the probability that each loan in the latest snapshot ever reaches 90 days past due.

    Each tenure has its own chain, solved exactly rather than iteratively: transient states are
    eliminated one at a time until all flows end in default or in the loan leaving the portfolio.
    """
    transient_states = lit([state for state in BUCKETS if state != DEFAULTED])
    absorbed_flows = col("ends")
    probability = when(col("bucket") == DEFAULTED, 1.0).otherwise(
        coalesce(
            try_divide(absorbed_flows[DEFAULTED], _sum_map_values(absorbed_flows)),
            lit(0.0),
        )
    )
    probabilities_df = (
        _build_markov_chains(loan_months_df, latest, "tenure")
        .select(
            "tenure",
            explode(aggregate(transient_states, "flows", _eliminate_state)).alias(
                "bucket", "ends"
            ),
        )
        .select("tenure", "bucket", probability.alias("default_probability"))
    )
    # The join key is skewed: most loans share one tenure and bucket. Materialize
    # `probabilities_df` so the planner knows it is small enough to broadcast.
    return (
        loan_months_df.filter(col("snapshot_date") == latest)
        .withColumn("bucket", dpd_bucket())
        .join(materialize(probabilities_df), ["tenure", "bucket"])
        .select(
            "loan_id",
            "tenure",
            "bucket",
            "default_probability",
            (col("default_probability") * col("balance")).alias("balance_at_risk"),
        )
    )


def _with_transitions(loan_months_df: DataFrame) -> DataFrame:
    """Add the loan's current bucket as `from_bucket` and its next month's state as `to_bucket`."""
    return loan_months_df.withColumn("from_bucket", dpd_bucket()).withColumn(
        "to_bucket", coalesce(next_month_value("from_bucket"), lit(ABSENT))
    )


def _build_markov_chains(
    loan_months_df: DataFrame, latest: date, *keys: str
) -> DataFrame:
    """Build a Markov chain for each key, one per row.

    `flows[from][to]` counts past transitions and `book[state]` counts loans in the latest snapshot.
    """
    snapshot_date = col("snapshot_date")
    counts_df = (
        _with_transitions(loan_months_df)
        .groupBy(*keys, "from_bucket", "to_bucket")
        .agg(
            count_if(snapshot_date < latest).alias("moved"),
            count_if(snapshot_date == latest).alias("held"),
        )
        .groupBy(*keys)
        .agg(
            collect_list(struct("from_bucket", "to_bucket", "moved", "held")).alias(
                "cells"
            )
        )
    )

    def count_transitions(origin: Column, target: Column) -> Column:
        matching_cells = F.filter(
            "cells", lambda c: (c.from_bucket == origin) & (c.to_bucket == target)
        )
        return _sum_array(matching_cells.moved)

    def count_latest_loans(state: Column) -> Column:
        return _sum_array(F.filter("cells", lambda c: c.from_bucket == state).held)

    flows = _build_state_map(
        lambda origin: _build_state_map(
            lambda target: count_transitions(origin, target)
        )
    )
    return counts_df.select(
        *keys, flows.alias("flows"), _build_state_map(count_latest_loans).alias("book")
    )


def _eliminate_state(flows: Column, state: Column) -> Column:
    """Redistribute flows into `state` across its successors, or to `ABSENT` if it has none."""
    outflows = map_filter(flows[state], lambda target, _: target != state)

    def redistribute_flow(row: Column, target: Column) -> Column:
        exit_probability = try_divide(outflows[target], _sum_map_values(outflows))
        share = coalesce(exit_probability, (target == ABSENT).cast("double"))
        return when(target == state, 0.0).otherwise(row[target] + row[state] * share)

    return transform_values(
        flows,
        lambda _, row: _build_state_map(lambda target: redistribute_flow(row, target)),
    )


def _build_state_map(value_fn: Callable[[Column], Column]) -> Column:
    """Build a map from every state to `value_fn(state)`."""
    states = lit(list(STATES))
    return map_from_arrays(states, transform(states, value_fn))


def _sum_array(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), add)


def _sum_map_values(state_map: Column) -> Column:
    return _sum_array(map_values(state_map))
