"""Group customer IDs linked by shared loans, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from loanmart.operators.skew import with_group_totals
from loanmart.sources.scratch import discard, materialize


def group_linked_customers(source: DataFrame) -> DataFrame:
    """Return one row per customer ID with its group: all IDs transitively linked by shared loans.

    Each of a loan's customers is linked to its minimum customer ID, the anchor. This gives the
    same connectivity as linking every pair, with only one edge per customer.
    """
    customer_id = col("customer_id")
    anchor = col("anchor")
    loan_customers = materialize(
        source.filter((col("loan_id") != "") & (customer_id != ""))
        .select("loan_id", "customer_id")
        .distinct()
    )
    # Count each loan only at its anchor, so summing over a group gives its distinct loan count.
    edges = materialize(
        with_group_totals(
            loan_customers,
            ["loan_id"],
            "customer_id",
            F.min(customer_id).alias("anchor"),
        )
        .groupBy(customer_id, anchor)
        .agg(count_if(customer_id == anchor).alias("loans"))
    )
    components = connected_components(
        edges.select(customer_id.alias("a"), anchor.alias("b"))
    )
    members = (
        edges.groupBy(customer_id)
        .agg(F.sum("loans").alias("loans"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("component", coalesce("component", customer_id))
    )
    return with_group_totals(
        members,
        ["component"],
        "customer_id",
        F.min(customer_id).alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("loans").alias("group_loans"),
    ).select("customer_id", "group_id", "group_customers", "group_loans")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another node by the edges `(a, b)`.

    A component is identified by one of its nodes. Uses local contraction (Łącki, Mirrokni
    and Włodarczyk, "Connected components at scale via local contractions", 2018): each node merges
    into the node with the minimum hash within two hops. A hub and its neighbours contract in one
    iteration, and a path of any length contracts in a logarithmic number of iterations.

    Join inputs are materialized, so adaptive query execution can split partitions skewed by hubs.
    """
    edges = materialize(_simplify_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = _assign_min_hash_components(edges, seed=len(mappings))
        mappings.append(mapping)
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping
        )
        contracted_edges = materialize(_simplify_edges(relabelled_edges))
        discard(edges)
        edges = contracted_edges
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _assign_min_hash_components(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `component`: the node with the minimum hash within two hops."""
    hashed_a, hashed_b = (
        struct(xxhash64(lit(seed), column), col(column).alias("id")) for column in "ab"
    )
    symmetric_edges = edges.union(edges.select("b", "a"))
    one_hop_min = materialize(
        symmetric_edges.groupBy("b").agg(
            F.min(least(hashed_a, hashed_b)).alias("lowest")
        )
    )
    two_hop_min = materialize(
        symmetric_edges.join(one_hop_min, "b")
        .groupBy(col("a").alias("node"))
        .agg(F.min("lowest").id.alias("component"))
    )
    discard(one_hop_min)
    return two_hop_min


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("new_name", column)
    )
    return relabelled.select(*df.columns)
