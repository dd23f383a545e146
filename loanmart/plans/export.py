"""Export a layer as gzip-compressed Parquet."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit

from loanmart.frames import lookup_by_snapshot
from loanmart.sources.formats import GZIP_PARQUET
from loanmart.sources.snapshots import SnapshotStore


def export_gzip(store: SnapshotStore, path: str) -> SnapshotStore:
    """Copy every snapshot of `store` to `path`, skipping those whose export is up to date."""
    export_store = SnapshotStore(
        store.spark, path, replace(store.layer, file_format=GZIP_PARQUET)
    )
    if export_store.path == store.path:
        raise ValueError(f"{path} is the layer itself; export it to another folder")
    manifests = store.require_finished(store.dates())
    lineage = {
        day: f"{store.layer.name} {manifest.version}"
        for day, manifest in manifests.items()
    }
    stale_dates = export_store.outdated(lineage)
    export_store.replace(store.read(stale_dates), stale_dates, lineage)
    return export_store


def build_export_manifest(
    export_store: SnapshotStore, bad_condition: Column
) -> DataFrame:
    """Count rows, rows matching `bad_condition` and bytes for each non-empty exported snapshot."""
    byte_counts = {day: export_store.byte_count(day) for day in export_store.dates()}
    return (
        export_store.read(byte_counts)
        .groupBy(lit(export_store.layer.name).alias("layer"), "snapshot_date")
        .agg(count("*").alias("row_count"), count_if(bad_condition).alias("bad_rows"))
        .withColumn("byte_count", lookup_by_snapshot(byte_counts))
    )
