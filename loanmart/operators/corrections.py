"""The correction (CDC) feed: loan-month upserts and deletes, possibly duplicated or unordered."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trim, when

from loanmart.functions.parsing import ascii_lower, empty_as_null, parse_date
from loanmart.operators.bronze import to_bronze
from loanmart.operators.labels import label_rows
from loanmart.operators.silver import transform_to_silver
from loanmart.operators.skew import with_neighbours
from loanmart.policy import CALENDAR, STANDARD_LABEL, LabelDefinition
from loanmart.schemas import CORRECTED_SCHEMA, GOLD_SCHEMA, LOAN_MONTH_KEY

# Ordering columns for corrections to the same loan-month; the latest takes precedence.
CHANGE_ORDER = ["changed_at", "change_id"]


def get_invalid_corrections(
    feed: DataFrame, dates: Sequence[date] = CALENDAR
) -> DataFrame:
    """Return the raw corrections that fail validation, each with its rejection `reason`."""
    return feed.withColumn("reason", _rejection_reason(dates)).filter(
        col("reason").isNotNull()
    )


def get_valid_corrections(
    feed: DataFrame, dates: Sequence[date] = CALENDAR
) -> DataFrame:
    """Return the valid corrections as silver rows, with `is_deleted` in place of `change_kind`."""
    valid = feed.filter(_rejection_reason(dates).isNull())
    flagged = valid.withColumn(
        "is_deleted", _normalized_change_kind() == "delete"
    ).drop("change_kind")
    return transform_to_silver(to_bronze(flagged))


def newest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per loan-month, partially aggregating before the shuffle."""
    value_cols = [
        name
        for name in corrections.columns
        if name not in LOAN_MONTH_KEY + CHANGE_ORDER
    ]
    return (
        corrections.groupBy(*LOAN_MONTH_KEY)
        .agg(F.max(struct(*CHANGE_ORDER, *value_cols)).alias("newest"))
        .select(*LOAN_MONTH_KEY, "newest.*")
    )


def init_corrected_table(loan_months: DataFrame) -> DataFrame:
    """Project loan-months onto the corrected table's schema, with a null `change_id`."""
    null_change_id = lit(None).cast("bigint")
    return loan_months.withColumn("change_id", null_change_id).select(
        *CORRECTED_SCHEMA.names
    )


def apply_corrections(target: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Apply the deletes and full-row upserts from `newest_corrections` to the corrected table."""
    return _replace_rows(
        target, latest_corrections, latest_corrections.filter(~col("is_deleted"))
    )


def compute_label_changes(
    labels: DataFrame,
    latest_corrections: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Compute the label inserts, updates and deletes caused by the output of `newest_corrections`.

    Only corrected loan-months are relabelled, since no other label can change.
    """

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"label": f"{prefix}_label", "customer_id": f"{prefix}_customer_id"}
        return df.select(*LOAN_MONTH_KEY, *renames).withColumnsRenamed(renames)

    old_labels = select_prefixed(
        labels.join(latest_corrections, LOAN_MONTH_KEY, "left_semi"), "old"
    )
    new_labels = select_prefixed(
        label_rows(latest_corrections.filter(~col("is_deleted")), definition), "new"
    )
    same_label = col("old_label") == col("new_label")
    same_customer = col("old_customer_id").eqNullSafe(col("new_customer_id"))
    change_type = (
        when(col("old_label").isNull(), "insert")
        .when(col("new_label").isNull(), "delete")
        .when(~(same_label & same_customer), "update")
    )
    return (
        old_labels.join(new_labels, LOAN_MONTH_KEY, "full")
        .select(
            *LOAN_MONTH_KEY,
            change_type.alias("change_type"),
            "old_label",
            "new_label",
            "old_customer_id",
            "new_customer_id",
        )
        .filter(col("change_type").isNotNull())
    )


def apply_label_changes(
    labels: DataFrame, changes: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Merge the changes from `compute_label_changes` into `labels`."""
    upserts = changes.filter(col("change_type") != "delete").withColumns(
        {
            "customer_id": col("new_customer_id"),
            "label": col("new_label"),
            "label_def": lit(definition.name),
        }
    )
    return _replace_rows(labels.select(*GOLD_SCHEMA.names), changes, upserts)


def build_version_history(corrections: DataFrame, loan_months: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity period per valid correction.

    The original ledger row is included as version 0, so the first correction gets its
    `dpd_before` from the preceding row in the same way as all later ones.
    """
    versions = corrections.select(
        *LOAN_MONTH_KEY,
        *CHANGE_ORDER,
        "is_deleted",
        when(~col("is_deleted"), col("dpd")).alias("dpd"),
    ).distinct()
    originals = (
        corrections.select(*LOAN_MONTH_KEY)
        .distinct()
        .join(loan_months.select(*LOAN_MONTH_KEY, "dpd"), LOAN_MONTH_KEY, "left")
    )
    history = versions.unionByName(originals, allowMissingColumns=True)
    return (
        with_neighbours(history, LOAN_MONTH_KEY, CHANGE_ORDER, carried=["dpd"])
        .filter(col("change_id").isNotNull())
        .select(
            "change_id",
            *LOAN_MONTH_KEY,
            (col("position") - 1).cast("int").alias("version_no"),
            col("changed_at").alias("valid_from"),
            col("next.changed_at").alias("valid_to"),
            "is_deleted",
            col("previous.dpd").alias("dpd_before"),
            col("dpd").alias("dpd_after"),
        )
    )


def _normalized_change_kind() -> Column:
    return ascii_lower(trim("change_kind"))


def _rejection_reason(dates: Sequence[date]) -> Column:
    """Return the reason a correction fails validation, or null if it is valid."""
    is_valid_kind = _normalized_change_kind().isin("upsert", "delete")
    is_valid_date = parse_date(col("snapshot_date")).isin(list(dates))
    return (
        when(~is_valid_kind.eqNullSafe(True), "unknown_kind")
        .when(empty_as_null(col("loan_id")).isNull(), "no_loan_id")
        .when(~is_valid_date.eqNullSafe(True), "no_such_snapshot")
    )


def _replace_rows(
    target: DataFrame, changed_keys: DataFrame, upserts: DataFrame
) -> DataFrame:
    unchanged = target.join(changed_keys, LOAN_MONTH_KEY, "left_anti")
    return unchanged.select(*target.columns).unionByName(
        upserts.select(*target.columns)
    )
