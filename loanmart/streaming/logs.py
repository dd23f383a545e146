"""Idempotent streaming sinks: replaying a micro-batch never duplicates rows."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from loanmart.frames import create_empty_df, union_by_name
from loanmart.sources.folders import Folder
from loanmart.sources.formats import PARQUET

BATCH = "batch"
_MARKER_FILE = "_batch.json"


class BatchLog:
    """An append-only table with one partition per micro-batch.

    Spark replays a failed batch with the same rows and batch ID. The replay overwrites that
    batch's partition, so every row is stored exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self._schema.names).withColumn(BATCH, lit(batch_id))
        PARQUET.write_partitions(df, self._folder.path, [BATCH])

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is None."""
        partition_dir = "" if batch_id is None else f"{BATCH}={batch_id}"
        if not self._folder.holds(partition_dir):
            return create_empty_df(self._spark, self._schema)
        reader = PARQUET.reader(self._spark).schema(self._schema)
        return reader.load(f"{self._folder.path}/{partition_dir}").drop(BATCH)


class UpsertLog:
    """A keyed merge-on-read table, stored as a compacted base plus recent per-batch changes.

    Each batch writes only its own changes. Every `interval` batches, these are compacted into a
    new base and their directories are reused, so storage and read cost don't grow with history.
    The base alternates between two directories, and a directory is committed only once its batch
    marker is written. A crash at any point leaves the last base and all later changes readable.

    `deduplicate` must return one row per key. It may use the `batch` column and must preserve it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
        interval: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType([*schema, StructField(BATCH, LongType())])
        self._keys = keys
        self._newest = deduplicate or self._from_last_batch
        self.interval = interval

    def append(self, df: DataFrame, batch_id: int) -> None:
        base_dir, base_batch_id = self._base()
        if batch_id <= base_batch_id:
            return
        changes_df = df.withColumn(BATCH, lit(batch_id).cast("long"))
        self._write(changes_df, f"changes-{batch_id - base_batch_id}", batch_id)
        if batch_id - base_batch_id >= self.interval:
            self._write(
                self._current(),
                "base-b" if base_dir == "base-a" else "base-a",
                batch_id,
            )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes written by a batch, if they have not been compacted yet."""
        return self._changes().filter(col(BATCH) == batch_id).drop(BATCH)

    def read(self) -> DataFrame:
        """Return one row per key. Only keys with uncompacted changes need deduplication."""
        return self._current().drop(BATCH)

    def _current(self) -> DataFrame:
        (base_dir, _), changes_df = self._base(), self._changes()
        if not base_dir:
            return self._newest(changes_df).select(*self._schema.names)
        base_df = self._load([base_dir])
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in self._keys
        ]
        upserted_df = self._newest(
            union_by_name(
                [base_df.join(changes_df, join_condition, "semi"), changes_df]
            )
        )
        return union_by_name(
            [base_df.join(changes_df, join_condition, "anti"), upserted_df]
        )

    def _from_last_batch(self, df: DataFrame) -> DataFrame:
        values = struct(*[name for name in df.columns if name not in self._keys])
        latest_df = df.groupBy(*self._keys).agg(max_by(values, BATCH).alias("values"))
        return latest_df.select(*self._keys, "values.*")

    def _base(self) -> tuple[str | None, int]:
        """Return the current base directory and the ID of the last batch compacted into it."""
        base_batch_id, base_dir = max(
            (self._mark(name), name) for name in ("base-a", "base-b")
        )
        return (base_dir if base_batch_id >= 0 else None), base_batch_id

    def _changes(self) -> DataFrame:
        _, base_batch_id = self._base()
        return self._load(
            [
                n
                for n in self._folder.names("changes-*")
                if self._mark(n) > base_batch_id
            ]
        )

    def _mark(self, subdir: str) -> int:
        return (self._folder.read_json(f"{subdir}/{_MARKER_FILE}") or {BATCH: -1})[
            BATCH
        ]

    def _write(self, df: DataFrame, subdir: str, batch_id: int) -> None:
        path = f"{self._folder.path}/{subdir}"
        PARQUET.writer(df.select(*self._schema.names)).save(path, mode="overwrite")
        self._folder.write_text(
            f"{subdir}/{_MARKER_FILE}", json.dumps({BATCH: batch_id})
        )

    def _load(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self._spark, self._schema)
        paths = [f"{self._folder.path}/{subdir}" for subdir in subdirs]
        return PARQUET.reader(self._spark).schema(self._schema).load(paths)
