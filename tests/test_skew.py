"""Tests that skew-tolerant operators return correct results and spread hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loanmart.operators.linkage import group_linked_customers
from loanmart.operators.skew import with_group_totals, with_neighbours
from loanmart.queries import customers
from loanmart.sources.snapshots import rebalance_by_snapshot
from tests.comparison import get_physical_plan, values
from tests.rows import make_df, make_ledger_row

ROW_COUNT = 6_000


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have the hot key 500."""
    key = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1_000)
    return spark.range(ROW_COUNT).withColumn("key", key)


def get_max_partition_size(df) -> int:
    return max(values(df.select(spark_partition_id().alias("task"))).values())


def test_group_totals_match_window_sum_without_partition_skew(skewed):
    actual_df = with_group_totals(skewed, ["key"], "id", F.sum("id").alias("total"))
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)
    assert get_max_partition_size(actual_df) < ROW_COUNT / 5


def test_neighbours_match_lag_and_lead_across_hot_key_partitions(skewed):
    df = skewed.withColumn("value", when(col("id") % 3 > 0, -col("id")))
    row_struct = struct("id", "value")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        lag(row_struct).over(window),
        lead(row_struct).over(window),
    )
    actual_df = with_neighbours(df, ["key"], ["id"], carried=["value"])
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_large_snapshot_is_rebalanced_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    columns = {"snapshot_date": lit("2023-07-01"), "loan_id": xxhash64("id")}
    rebalanced_df = rebalance_by_snapshot(
        spark.range(ROW_COUNT, numPartitions=8).withColumns(columns)
    )
    partitions_df = rebalanced_df.groupBy(spark_partition_id()).agg(F.max("loan_id"))
    assert len(partitions_df.collect()) >= 4


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_monthly_exposure,
        customers.cross_default_loans,
        customers.customer_prior_labels,
    ],
)
def test_joining_loan_months_to_totals_scans_source_once(spark, data_dirs, query):
    result_df = query(spark, data_dirs["odd"])
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_customer_groups_match_reference_connected_components(spark):
    rng = Random(0)
    chain = rng.sample(range(1_000, 2_000), 300)
    edges = [(f"chain {n}", f"C{c}") for n in range(299) for c in chain[n : n + 2]]
    edges += [("hub", f"H{n}") for n in range(200)]
    edges += [(f"L{rng.randrange(200)}", f"C{rng.randrange(200)}") for _ in range(220)]

    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(set(edge).union(*overlapping))
    expected = []
    for component in components:
        members = component & {customer for _, customer in edges}
        expected += [
            (c, min(members), len(members), len(component - members)) for c in members
        ]

    incomplete_edges = [
        (None, "C1000"),
        (None, "H0"),
        ("", "H1"),
        ("hub", ""),
        ("chain 1", None),
    ]
    rows = [
        make_ledger_row(loan_id, customer_id=customer)
        for loan_id, customer in edges + incomplete_edges
    ]
    assert sorted(group_linked_customers(make_df(spark, rows)).collect()) == sorted(
        expected
    )
