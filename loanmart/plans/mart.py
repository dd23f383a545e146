"""The bronze, silver and gold layers under one root path, and the jobs that sync them with the source."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, xxhash64
from pyspark.sql.types import DataType

from loanmart.dates import DateLike, Dates, as_dates, month_starts
from loanmart.frames import (
    create_calendar_df,
    quoted_col,
    create_values_df,
    lookup_by_snapshot,
    union_by_name,
)
from loanmart.operators.bronze import to_bronze, filter_by_snapshot_dates
from loanmart.plans.layers import (
    BuildReport,
    build_bronze,
    build_gold,
    build_silver,
    get_gold_lineage,
    get_silver_lineage,
)
from loanmart.plans.undeclared import infer_undeclared_types
from loanmart.policy import STANDARD_LABEL, LabelDefinition
from loanmart.session import run_in_parallel
from loanmart.sources.ledger_csv import read_ledger_csv
from loanmart.sources.snapshots import BRONZE, FEATURES, GOLD, SILVER, SnapshotStore

log = logging.getLogger(__name__)


class Mart:
    """Bronze, silver and gold layers stored under `path`, with gold labelled by `definition`.

    `extra_types` maps undeclared source columns to their silver types. Other undeclared columns
    remain strings or, with `infer_types`, get the narrowest type that fits all their bronze values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definition: LabelDefinition = STANDARD_LABEL,
        extra_types: Mapping[str, DataType] | None = None,
        infer_types: bool = False,
    ):
        self.spark = spark
        self.definition = definition
        self.extra_types = dict(extra_types or {})
        self.infer_types = infer_types
        self.bronze = SnapshotStore(spark, f"{path}/bronze", BRONZE)
        self.silver = SnapshotStore(spark, f"{path}/silver", SILVER)
        self.gold = SnapshotStore(spark, f"{path}/gold", GOLD)
        self.stores = (self.bronze, self.silver, self.gold)
        self.features = SnapshotStore(spark, f"{path}/features", FEATURES)

    def run(self, source: DataFrame, dates: Dates) -> list[BuildReport]:
        """Build `dates` in all three layers, overwriting any existing snapshots."""
        dates = as_dates(dates)
        return [
            build_bronze(source, self.bronze, dates),
            build_silver(self.bronze, self.silver, dates, self.silver_types()),
            build_gold(self.silver, self.gold, dates, self.definition),
        ]

    def resume(self, source: DataFrame, dates: Dates) -> list[BuildReport]:
        """Resume an interrupted run, using the stored manifests to skip completed snapshots.

        A snapshot is rebuilt if it is incomplete, or if its input was rebuilt after it.
        """
        dates = as_dates(dates)
        prior_attempts = [
            m.attempt for store in self.stores for m in store.receipts(dates).values()
        ]
        attempt = max(prior_attempts, default=0) + 1
        missing_dates = set(dates) - set(self.bronze.receipts(dates))
        bronze_report = build_bronze(source, self.bronze, missing_dates, attempt)
        return [bronze_report, *self._catch_up(dates, attempt)]

    def refresh(
        self, source: DataFrame, dates: Dates, by_content: bool = False
    ) -> list[date]:
        """Rebuild the snapshots in `dates` whose source rows have changed, and return their dates.

        A snapshot is stale if its row count or `received_at` values differ from the source, which
        only requires scanning one silver column. `by_content` compares every bronze column instead,
        so it also detects in-place updates. Snapshots left incomplete by an earlier run are
        rebuilt as well.
        """
        dates = as_dates(dates)
        store = self.bronze if by_content else self.silver
        manifests = store.receipts(self.bronze.receipts(dates))
        dfs = filter_by_snapshot_dates(to_bronze(source), dates), store.scan(manifests)
        current, stored = run_in_parallel(
            self.spark, lambda df: compute_fingerprints(df, by_content), dfs
        )
        stale_dates = [
            day
            for day in dates
            if day not in manifests or current.get(day) != stored.get(day)
        ]
        log.info("%d of %d snapshots are stale", len(stale_dates), len(dates))
        build_bronze(source, self.bronze, stale_dates)
        self._catch_up(dates, attempt=1)
        return stale_dates

    def silver_types(self) -> dict[str, DataType]:
        """Return the current silver types for undeclared columns."""
        inferred_types = (
            infer_undeclared_types(self.bronze, self.extra_types)
            if self.infer_types
            else {}
        )
        return inferred_types | self.extra_types

    def counts(self, dates: Dates) -> DataFrame:
        """Count each layer's rows and the bad labels per date by scanning the stored files."""
        dates = as_dates(dates)
        layer = col("layer")
        layer_names = [store.layer.name for store in self.stores]
        layer_dfs = [
            self.bronze.read(dates).select("snapshot_date"),
            self.silver.read(dates).select("snapshot_date"),
            self.gold.read(dates).select("snapshot_date", "label"),
        ]
        tagged_dfs = [
            df.withColumn("layer", lit(name))
            for df, name in zip(layer_dfs, layer_names)
        ]
        return (
            union_by_name([create_calendar_df(self.spark, dates), *tagged_dfs])
            .groupBy("snapshot_date")
            .agg(
                *[
                    count_if(layer == name).alias(f"{name}_rows")
                    for name in layer_names
                ],
                count_if(col("label") == 1).alias("bad_labels"),
            )
        )

    def status(self, dates: Dates) -> DataFrame:
        """Return the row count and successful attempt per layer and date, or nulls if incomplete."""
        dates = as_dates(dates)

        def get_layer_status(store: SnapshotStore) -> DataFrame:
            manifests = store.receipts(dates)
            attempts = {day: manifest.attempt for day, manifest in manifests.items()}
            attempt = lookup_by_snapshot(attempts).cast("int")
            stored_df = store.scan(manifests).select(
                "snapshot_date", lit(True).alias("stored")
            )
            return (
                union_by_name([create_calendar_df(self.spark, dates), stored_df])
                .groupBy(lit(store.layer.name).alias("layer"), "snapshot_date")
                .agg(
                    when(attempt.isNotNull(), count("stored")).alias("row_count"),
                    attempt.alias("attempt"),
                )
            )

        return union_by_name([get_layer_status(store) for store in self.stores])

    def schemas(self) -> DataFrame:
        """Verify every snapshot, then return the columns and types of each layer's read schema."""
        schema_rows = []
        for store in self.stores:
            store.verify()
            schema_rows += [
                [store.layer.name, *column] for column in store.read().dtypes
            ]
        entry = col("entry")
        return create_values_df(
            self.spark, "entry", "array<string>", schema_rows
        ).select(
            entry[0].alias("layer"),
            entry[1].alias("column_name"),
            entry[2].alias("data_type"),
        )

    def _catch_up(self, dates: list[date], attempt: int) -> list[BuildReport]:
        """Rebuild outdated silver and then gold snapshots from their upstream layers."""
        outdated = self.silver.outdated(
            get_silver_lineage(self.bronze.require_finished(dates))
        )
        silver_report = build_silver(
            self.bronze, self.silver, outdated, self.silver_types(), attempt
        )
        outdated = self.gold.outdated(
            get_gold_lineage(self.silver.receipts(dates), self.definition)
        )
        return [
            silver_report,
            build_gold(self.silver, self.gold, outdated, self.definition, attempt),
        ]


def run_mart(
    spark: SparkSession,
    source_csv: str,
    path: str,
    start: DateLike,
    end: DateLike,
    definition: LabelDefinition = STANDARD_LABEL,
    extra_types: Mapping[str, DataType] | None = None,
) -> Mart:
    """Build all layers under `path` from a CSV export, for every month from `start` to `end`.

    Types of undeclared columns are inferred unless specified in `extra_types`.
    """
    dates = month_starts(start, end)
    mart = Mart(spark, path, definition, extra_types, infer_types=True)
    mart.run(read_ledger_csv(spark, source_csv), dates)
    return mart


def compute_fingerprints(df: DataFrame, by_content: bool) -> dict[date, tuple]:
    """Return an order-independent fingerprint per snapshot: its row count and sum of row hashes."""
    column_names = (
        df.columns if by_content else {"snapshot_date", "received_at"} & set(df.columns)
    )
    columns = [quoted_col(df, name) for name in sorted(column_names)]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
    summary_df = df.groupBy("snapshot_date").agg(count("*"), F.sum(row_hash))
    return {day: tuple(metrics) for day, *metrics in summary_df.collect()}
