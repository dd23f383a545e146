"""Storage for a mart layer, with one partition directory per snapshot date.

    <path>/snapshot=2023-01-01/part-*.parquet    all columns, so the partition is self-contained
    <path>/snapshot=2023-01-01/_receipt.json     manifest, written last to commit the snapshot

Spark's partition overwrite replaces a directory along with its manifest, so an interrupted run
leaves each snapshot unchanged, fully rewritten, or without a manifest. Concurrent writes to the
same snapshot are not supported.

Streams append to the same partitions, staging their files under `<path>/_staged/<stream>`.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, to_json
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from loanmart import schemas
from loanmart.dates import Dates, as_date, as_dates
from loanmart.frames import quoted_col, create_empty_df, snapshot_date_in, union_by_name
from loanmart.schemas import SchemaError, require_columns
from loanmart.session import (
    run_in_parallel,
    get_compressed_split_settings,
    read_with_settings,
)
from loanmart.sources.folders import Folder
from loanmart.sources.formats import GZIP_CSV, PARQUET, FileFormat
from loanmart.sources.scratch import discard, materialize

log = logging.getLogger(__name__)

PARTITION = "snapshot"
MANIFEST_FILE = "_receipt.json"
# High enough that dates rarely share a partition. This does not cap the number of write tasks.
_REBALANCE_PARTITIONS = 200
# Up to this many rows fit in a task's memory, regardless of how the files are split.
_FEW_ROWS = 1_000_000
_WHOLE_FILE_READ_SETTINGS = {
    f"spark.sql.files.{n}": "1t" for n in ("maxPartitionBytes", "openCostInBytes")
}


class IncompleteSnapshotError(RuntimeError):
    """Raised when a requested snapshot is missing or only partially written."""


@dataclass(frozen=True)
class Layer:
    """The required schema and file layout for a layer's snapshots.

    Each file is sorted by `sorted_by`, so filters on those columns can skip most of its pages.
    """

    name: str
    schema: StructType
    file_format: FileFormat = PARQUET
    sorted_by: tuple[str, ...] = ()


BRONZE = Layer("bronze", schemas.BRONZE_SCHEMA, GZIP_CSV)
SILVER = Layer("silver", schemas.SILVER_SCHEMA, sorted_by=("mob",))
GOLD = Layer("gold", schemas.GOLD_SCHEMA)
CORRECTED = Layer("corrected loan-months", schemas.CORRECTED_SCHEMA)
FEATURES = Layer("features", schemas.FEATURE_SCHEMA)
SKETCHES = Layer("borrower sketches", schemas.SKETCH_SCHEMA)


@dataclass(frozen=True)
class SnapshotManifest:
    """Metadata for a committed snapshot, available without reading its data files.

    `version` changes on every write. `built_from` identifies the input at write time, so later
    runs can detect a stale snapshot. `attempt` is the attempt number of the backfill that wrote it.
    """

    row_count: int
    schema_json: str
    version: str
    built_from: str | None
    attempt: int

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


def rebalance_by_snapshot(rows: DataFrame) -> DataFrame:
    """Rebalance by snapshot date before a write, so tasks don't each write a file for every date.

    Large snapshots are split across tasks according to their size. Rows read from a store are
    already clustered by date and don't need this shuffle.
    """
    return rows.hint("rebalance", _REBALANCE_PARTITIONS, "snapshot_date")


class SnapshotStore:
    """Reads and writes the snapshots of one layer."""

    def __init__(self, spark: SparkSession, path: str, layer: Layer):
        self.spark = spark
        self.layer = layer
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def snapshot_path(self, day: date) -> str:
        return f"{self.path}/{PARTITION}={day}"

    def dates(self) -> list[date]:
        """List all partition dates, including uncommitted ones."""
        return as_dates(self._folder.partition_values(PARTITION))

    def file_names(self, day: date) -> list[str]:
        """List the names of a snapshot's data files."""
        return self._folder.names(f"{PARTITION}={day}/part-*")

    def byte_count(self, day: date) -> int:
        """Return the total size of a snapshot's data files in bytes."""
        return self._folder.byte_count(f"{PARTITION}={day}/part-*")

    def receipts(self, dates: Iterable[date]) -> dict[date, SnapshotManifest]:
        """Return the manifests of the committed snapshots among `dates`."""
        manifests = {day: self._read_receipt(day) for day in dates}
        return {day: manifest for day, manifest in manifests.items() if manifest}

    def require_finished(self, dates: Iterable[date]) -> dict[date, SnapshotManifest]:
        """Return the manifests for all `dates`, raising if any is missing."""
        dates = list(dates)
        manifests = self.receipts(dates)
        if missing_dates := [str(day) for day in dates if day not in manifests]:
            raise IncompleteSnapshotError(
                f"{self.path} has no finished {', '.join(missing_dates)}"
            )
        return manifests

    def outdated(self, source_versions: Mapping[date, str]) -> list[date]:
        """Return the dates that are uncommitted or were built from a different source version."""
        up_to_date = {
            d
            for d, m in self.receipts(source_versions).items()
            if m.built_from == source_versions[d]
        }
        return sorted(set(source_versions) - up_to_date)

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given snapshots (default: all). Filters on `snapshot_date` prune partitions."""
        return self.scan(
            self.require_finished(self.dates() if dates is None else as_dates(dates))
        )

    def scan(
        self, manifests: Mapping[date, SnapshotManifest], by_file: bool = False
    ) -> DataFrame:
        """Read snapshots using manifests that the caller has already loaded.

        Missing columns are filled with nulls. Columns with conflicting types are cast to string,
        unless all of the types are numeric. With `by_file`, each task reads one whole file.
        """
        if not manifests:
            return create_empty_df(self.spark, self.layer.schema)
        is_large = (
            sum(manifest.row_count for manifest in manifests.values()) > _FEW_ROWS
        )
        split_settings = (
            _WHOLE_FILE_READ_SETTINGS
            if by_file
            else get_compressed_split_settings(self.spark) if is_large else {}
        )
        dfs = [
            self._load(*group, split_settings) for group in self._by_schema(manifests)
        ]
        types_by_column = defaultdict(set)
        for field in (field for df in dfs for field in df.schema):
            types_by_column[field.name].add(
                isinstance(field.dataType, NumericType) or field.dataType
            )

        def align_types(rows: DataFrame) -> DataFrame:
            conflicting_cols = [
                name for name in rows.columns if len(types_by_column[name]) > 1
            ]
            return rows.withColumns(
                {n: quoted_col(rows, n).cast("string") for n in conflicting_cols}
            )

        return union_by_name([align_types(df) for df in dfs])

    def replace(
        self,
        rows: DataFrame,
        dates: Dates,
        built_from: Mapping[date, str] | None = None,
        attempt: int = 1,
        presorted: bool = False,
    ) -> dict[date, int]:
        """Overwrite the partitions for `dates` with the matching rows and return their row counts.

        All dates are written in a single job. A date with no rows becomes an empty snapshot, and
        other partitions are untouched. Set `presorted` if `rows` is already in the layer's order.
        """
        dates = as_dates(dates)
        self._require_fit(rows)
        if not dates:
            return {}
        # Observe in the write stage, where a retried task is only counted once. The sketch has
        # capacity for every date, so its counts are exact.
        observation = Observation()
        counts_expr = expr(
            f"approx_top_k(snapshot_date, {len(dates)}, {2 * len(dates)})"
        )
        observed_df = rows.filter(snapshot_date_in(dates)).observe(
            observation, to_json(counts_expr).alias("tally")
        )
        output_df = self._filed(observed_df, presorted)
        self.layer.file_format.write_partitions(output_df, self.path, [PARTITION])
        counts = {
            entry["item"]: entry["count"]
            for entry in json.loads(observation.get["tally"])
        }
        row_counts = {day: counts.get(str(day), 0) for day in dates}
        self.finish(rows.schema, row_counts, built_from, attempt)
        return row_counts

    def append(self, rows: DataFrame, stream_name: str, batch_id: int) -> bool:
        """Idempotently append a micro-batch to the snapshots for its dates.

        The batch is staged along with its pending manifests, then its files are moved into place.
        A retry resumes from the staged data and returns False to indicate that `rows` was not read
        again. A snapshot missing any of the batch's columns is rewritten once to add them.
        """
        self._require_fit(rows)
        intent_file, commit_file = (
            f"_staged/{stream_name}/{name}.json" for name in ("begun", "done")
        )
        batch_info = self._folder.read_json(intent_file) or {"id": -1}
        if batch_info["id"] > batch_id:
            raise ValueError(
                f"{self.path} has taken later batches from {stream_name}; use a new name"
            )

        def commit_partition(day: str) -> None:
            partition_dir = f"{PARTITION}={day}"
            for name in self._folder.names(
                f"{batch_info['folder']}/{partition_dir}/part-*"
            ):
                self._folder.move(
                    f"{batch_info['folder']}/{partition_dir}/{name}",
                    f"{partition_dir}/{name}",
                )
            self.issue(as_date(day), SnapshotManifest(**batch_info["receipts"][day]))

        def commit_batch() -> None:
            run_in_parallel(self.spark, commit_partition, batch_info["receipts"])
            self._folder.write_text(
                commit_file, json.dumps({"id": batch_id}), replace=True
            )

        if batch_info["id"] == batch_id:
            if self._folder.read_json(commit_file) != {"id": batch_id}:
                commit_batch()
            return False
        staging_name = f"_staged/{stream_name}/{uuid4().hex}"
        staging_folder = Folder(self.spark, f"{self.path}/{staging_name}")
        staging_folder.create_temporary(outlive_a_stop=True)
        batch_info = {
            "id": batch_id,
            "folder": staging_name,
            "receipts": self._stage(rows, staging_folder),
        }
        self._folder.write_text(intent_file, json.dumps(batch_info), replace=True)
        commit_batch()
        staging_folder.remove_temporary()
        return True

    def finish(
        self,
        schema: StructType,
        row_counts: Mapping[date, int],
        built_from: Mapping[date, str] | None = None,
        attempt: int = 1,
    ) -> None:
        """Commit a partitioned write: truncate dates that received no rows and write manifests."""
        version = uuid4().hex
        self._clear(
            [day for day, row_count in row_counts.items() if not row_count], schema
        )

        def commit_snapshot(day: date) -> None:
            source_version = built_from[day] if built_from else None
            self.issue(
                day,
                SnapshotManifest(
                    row_counts[day], schema.json(), version, source_version, attempt
                ),
            )

        run_in_parallel(self.spark, commit_snapshot, row_counts)
        for day, row_count in row_counts.items():
            log.info(
                "%s: %d rows in %s", self.layer.name, row_count, self.snapshot_path(day)
            )

    def issue(self, day: date, manifest: SnapshotManifest) -> None:
        """Write the manifest that marks a snapshot as committed."""
        self._folder.write_text(
            self._receipt_name(day), json.dumps(asdict(manifest)), replace=True
        )

    def verify(self) -> None:
        """Validate every snapshot's data files, raising if they don't match the layer's schema."""
        for paths, schema in self._by_schema(self.require_finished(self.dates())):
            if mismatches := self.layer.file_format.misfits(self.spark, paths, schema):
                raise SchemaError(
                    f"{', '.join(mismatches)} must hold {schema.simpleString()}"
                )

    def _require_fit(self, rows: DataFrame) -> None:
        require_columns(rows.schema, self.layer.schema, f"input for {self.layer.name}")
        if PARTITION in map(str.lower, rows.columns):
            raise SchemaError(
                f"the column name {PARTITION} is kept for the partition folders"
            )

    def _filed(self, rows: DataFrame, presorted: bool = False) -> DataFrame:
        output_df = rows.withColumn(PARTITION, col("snapshot_date"))
        if presorted or not self.layer.sorted_by:
            return output_df
        return output_df.sortWithinPartitions(PARTITION, *self.layer.sorted_by)

    def _clear(self, dates: list[date], schema: StructType) -> None:
        """Truncate each snapshot to one zero-row file. New partitions get a copy of the first."""
        if not dates:
            return
        overwrite_dates = {dates[0], *set(dates).intersection(self.dates())}

        def write_empty_file(day: date) -> None:
            writer = self.layer.file_format.writer(create_empty_df(self.spark, schema))
            writer.mode("overwrite").save(self.snapshot_path(day))

        def copy_empty_file(day: date) -> None:
            self._folder.copy(
                f"{PARTITION}={dates[0]}/{name}", f"{PARTITION}={day}/{name}"
            )

        run_in_parallel(self.spark, write_empty_file, overwrite_dates)
        (name,) = self.file_names(dates[0])
        run_in_parallel(self.spark, copy_empty_file, set(dates) - overwrite_dates)

    def _stage(self, rows: DataFrame, staging_folder: Folder) -> dict[str, dict]:
        """Stage rows with non-null dates in the merged schema and return the pending manifests."""
        file_format = self.layer.file_format
        writer = file_format.writer(
            self._filed(rows.filter(col("snapshot_date").isNotNull()))
        )
        writer.option("partitionOverwriteMode", "static").save(
            staging_folder.path, mode="overwrite", partitionBy=PARTITION
        )
        dates = as_dates(staging_folder.partition_values(PARTITION))
        existing = self.require_finished(sorted(set(dates).intersection(self.dates())))
        batch_schema = rows.schema.simpleString()
        if mismatched := {
            day: m
            for day, m in existing.items()
            if m.schema.simpleString() != batch_schema
        }:
            template_df = create_empty_df(
                self.spark, union_by_name([self.scan(existing), rows]).schema
            )
            if template_df.schema.simpleString() != batch_schema:
                return self._stage(union_by_name([template_df, rows]), staging_folder)
            widened_df = materialize(
                union_by_name([template_df, self.scan(mismatched)])
            )
            self.replace(
                widened_df,
                mismatched,
                {day: m.built_from for day, m in mismatched.items()},
            )
            discard(widened_df)

        new_manifest = SnapshotManifest(0, rows.schema.json(), uuid4().hex, None, 1)
        reader = file_format.reader(self.spark).schema(
            _with_partition_field(rows.schema)
        )
        manifests = {}
        for day, added_count in (
            reader.load(staging_folder.path).groupBy(PARTITION).count().collect()
        ):
            previous = existing.get(day, new_manifest)
            lineage = {"built_from": previous.built_from, "attempt": previous.attempt}
            manifests[str(day)] = asdict(
                replace(
                    new_manifest, row_count=previous.row_count + added_count, **lineage
                )
            )
        return manifests

    def _by_schema(
        self, manifests: Mapping[date, SnapshotManifest]
    ) -> list[tuple[list[str], StructType]]:
        """Group snapshot paths by schema, validating each schema against the layer."""
        paths_by_schema = defaultdict(list)
        for day, manifest in manifests.items():
            paths_by_schema[manifest.schema].append(self.snapshot_path(day))
        for schema, paths in paths_by_schema.items():
            require_columns(schema, self.layer.schema, paths[0])
        return [(paths, schema) for schema, paths in paths_by_schema.items()]

    def _load(
        self, paths: list[str], schema: StructType, split_settings: Mapping[str, str]
    ) -> DataFrame:
        def read(spark: SparkSession) -> DataFrame:
            reader = self.layer.file_format.reader(spark).option("basePath", self.path)
            return reader.schema(_with_partition_field(schema)).load(paths)

        df = read_with_settings(self.spark, split_settings, read)
        return df.withColumn("snapshot_date", col(PARTITION)).drop(PARTITION)

    def _read_receipt(self, day: date) -> SnapshotManifest | None:
        fields = self._folder.read_json(self._receipt_name(day))
        return SnapshotManifest(**fields) if fields else None

    @staticmethod
    def _receipt_name(day: date) -> str:
        return f"{PARTITION}={day}/{MANIFEST_FILE}"


def _with_partition_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(PARTITION, DateType())])
