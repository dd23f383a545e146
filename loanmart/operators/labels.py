"""Gold: default labels, the definitions behind them, and a look into the label store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    row_number,
)

from loanmart.functions.arrears import bad_flag
from loanmart.policy import STANDARD_LABEL, LabelDefinition
from loanmart.schemas import GOLD_SCHEMA
from loanmart.sources.scratch import materialize


def label_rows(
    silver: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """One label for every silver row in the definition's month on book."""
    judged = silver.filter(col("mob") == definition.at_mob)
    verdict = {"label": bad_flag(definition.min_dpd), "label_def": lit(definition.name)}
    return judged.withColumns(verdict).select(*GOLD_SCHEMA.names)


def build_labels_for_definitions(
    silver: DataFrame, definitions: DataFrame
) -> DataFrame:
    """`label_rows` under each of `complete_definitions`, in a single pass."""
    judged = silver.join(definitions, col("mob") == col("at_mob"))
    return judged.withColumn("label", bad_flag(col("min_dpd"))).select(
        *GOLD_SCHEMA.names
    )


def get_complete_definitions(table: DataFrame) -> DataFrame:
    """The distinct pairs of `min_dpd` and `at_mob` that lack neither, each with its `label_def`.

    They are stored, so that a join knows their size and broadcasts them only if they are few.
    """
    name = concat("min_dpd", lit("dpd_"), "at_mob", lit("mob"))
    pairs = table.select("min_dpd", "at_mob").dropna().distinct()
    return materialize(pairs.withColumn("label_def", name))


def get_incomplete_definitions(table: DataFrame) -> DataFrame:
    """The definitions that lack a parameter."""
    return table.filter(col("min_dpd").isNull() | col("at_mob").isNull())


def summarize_labels(labels: DataFrame) -> DataFrame:
    """One row: how many labels there are, how many are bad, and which snapshots hold them."""
    return labels.agg(
        F.count("*").alias("row_count"),
        count_if(col("label") == 1).alias("bad_count"),
        count_distinct("snapshot_date").alias("snapshot_count"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
    )


def get_first_labels(labels: DataFrame, count: int = 20) -> DataFrame:
    """The first `count` labels by date and ids, numbered. Each task hands on only its own first."""
    order = [
        asc_nulls_last(c) for c in ("snapshot_date", "loan_id", "customer_id", "label")
    ]
    head = labels.orderBy(*order).limit(count)
    return head.select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
