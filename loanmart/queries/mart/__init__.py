"""Queries that build the mart layers from the ledger and inspect them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanmart.dates import month_starts
from loanmart.functions.arrears import is_bad
from loanmart.operators.bronze import to_bronze
from loanmart.operators.curves import with_dpd_flag
from loanmart.operators.labels import get_first_labels, summarize_labels
from loanmart.operators.requests import (
    get_invalid_requests,
    expand_requests_to_snapshots,
)
from loanmart.operators.silver import transform_to_silver, cast_to_declared_types
from loanmart.plans.export import export_gzip, build_export_manifest
from loanmart.plans.label_sets import LabelSets
from loanmart.plans.layers import build_bronze, build_features, build_gold, build_silver
from loanmart.plans.mart import Mart, run_mart
from loanmart.plans.requests import run_backfill_requests
from loanmart.plans.upkeep import purge_customers
from loanmart.policy import CALENDAR, LATEST_SNAPSHOT, RETAIN_FROM, LabelDefinition
from loanmart.queries.inputs import (
    export_ledger,
    create_scratch_store,
    read_definitions,
    read_loan_months,
    read_silver,
    build_bronze_store,
    build_gold_store,
    build_silver_store,
)
from loanmart.schemas import DECLARED_COLUMNS, DERIVED_TYPES, LOAN_MONTH_KEY
from loanmart.sources.ledger_csv import read_ledger_csv
from loanmart.sources.scratch import scratch_folder
from loanmart.sources.set_aside import quarantine_rows
from loanmart.sources.snapshots import BRONZE, FEATURES, GOLD, SILVER
from loanmart.sources.tables import LEDGER, REQUESTS

log = logging.getLogger(__name__)


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each backfill request into monthly snapshots, quarantining invalid requests."""
    requests = REQUESTS.read(spark, data_dir)
    quarantine_rows(
        get_invalid_requests(requests),
        scratch_folder(spark),
        "requests have invalid dates",
    )
    return expand_requests_to_snapshots(requests)


def bronze_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest snapshot of the source CSV into bronze unchanged and read it back."""
    source_df = read_ledger_csv(spark, export_ledger(spark, data_dir))
    return build_bronze(
        source_df, create_scratch_store(spark, BRONZE), LATEST_SNAPSHOT
    ).read_back()


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all monthly bronze snapshots from the source CSV and read them back."""
    source_df = read_ledger_csv(spark, export_ledger(spark, data_dir))
    return build_bronze(
        source_df, create_scratch_store(spark, BRONZE), CALENDAR
    ).read_back()


def ledger_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the full ledger to its declared types. Missing and unparseable values become null."""
    return cast_to_declared_types(to_bronze(LEDGER.read(spark, data_dir))).select(
        *DECLARED_COLUMNS
    )


def ledger_arrears_any_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrears and the bad flag per ledger row, including daily and month-end snapshots."""
    silver_df = transform_to_silver(to_bronze(LEDGER.read(spark, data_dir)))
    return with_dpd_flag(
        silver_df.select(*LOAN_MONTH_KEY, "due_amt", "overdue_amt", *DERIVED_TYPES)
    )


def silver_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest silver snapshot from its stored bronze snapshot and read it back."""
    bronze = build_bronze_store(spark, data_dir, [LATEST_SNAPSHOT])
    return build_silver(
        bronze, create_scratch_store(spark, SILVER), LATEST_SNAPSHOT
    ).read_back()


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full silver layer from stored bronze and read it back."""
    bronze = build_bronze_store(spark, data_dir, CALENDAR)
    return build_silver(
        bronze, create_scratch_store(spark, SILVER), CALENDAR
    ).read_back()


def silver_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current silver row for each loan and snapshot."""
    return read_loan_months(spark, data_dir)


def gold_label_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels from the latest stored silver snapshot and read them back."""
    silver = build_silver_store(spark, data_dir, [LATEST_SNAPSHOT])
    return build_gold(
        silver, create_scratch_store(spark, GOLD), LATEST_SNAPSHOT
    ).read_back()


def gold_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full label store from stored silver and read it back."""
    return build_gold(
        build_silver_store(spark, data_dir), create_scratch_store(spark, GOLD), CALENDAR
    ).read_back()


def gold_label_redefine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store after relabelling snapshots from 2024 onward as 60 DPD at MOB 9."""
    silver = build_silver_store(spark, data_dir)
    gold = create_scratch_store(spark, GOLD)
    build_gold(silver, gold, CALENDAR)
    rerun_dates = month_starts("2024-01-01", LATEST_SNAPSHOT)
    build_gold(silver, gold, rerun_dates, LabelDefinition(min_dpd=60, at_mob=9))
    return gold.read()


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time six-month features per borrower and snapshot and read them back."""
    silver = build_silver_store(spark, data_dir)
    return build_features(
        silver, create_scratch_store(spark, FEATURES), CALENDAR
    ).read_back()


def label_store_all_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a label set for every complete label definition and read them all back."""
    definitions = read_definitions(spark, data_dir)
    label_sets = LabelSets(spark, scratch_folder(spark))
    label_sets.build(read_silver(spark, data_dir), CALENDAR, definitions)
    return label_sets.read()


def label_store_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of the label store and log its schema."""
    labels = build_gold_store(spark, data_dir).read()
    log.info("the label store has the columns %s", labels.dtypes)
    return summarize_labels(labels)


def label_store_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the label store."""
    return get_first_labels(build_gold_store(spark, data_dir).read())


def mart_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the source CSV to gold and return counts per layer and snapshot."""
    source_csv = export_ledger(spark, data_dir)
    folder = scratch_folder(spark)
    return run_mart(spark, source_csv, folder, CALENDAR[0], LATEST_SNAPSHOT).counts(
        CALENDAR
    )


def mart_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge borrowers inactive for a year and report the deletions per layer and snapshot."""
    mart = Mart(spark, scratch_folder(spark))
    mart.run(LEDGER.read(spark, data_dir), CALENDAR)
    return purge_customers(mart, RETAIN_FROM)


def backfill_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all requested months in a single run and report the results for each request."""
    requests = REQUESTS.read(spark, data_dir)
    source_df = LEDGER.read(spark, data_dir)
    return run_backfill_requests(
        requests, source_df, Mart(spark, scratch_folder(spark))
    )


def layer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemas of the three stored layers, validating every snapshot."""
    mart = Mart(spark, scratch_folder(spark))
    mart.run(LEDGER.read(spark, data_dir), CALENDAR)
    return mart.schemas()


def layer_gzip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver and gold as gzip Parquet and report rows, bad rows and bytes per snapshot."""
    silver = build_silver_store(spark, data_dir)
    gold = build_gold(silver, create_scratch_store(spark, GOLD), CALENDAR).store
    folder = scratch_folder(spark)
    return build_export_manifest(
        export_gzip(silver, f"{folder}/silver"), is_bad()
    ).unionByName(
        build_export_manifest(export_gzip(gold, f"{folder}/gold"), col("label") == 1)
    )
