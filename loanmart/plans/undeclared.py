"""Infer silver types for bronze columns that are not in the declared schema."""

import json
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql.functions import bit_and
from pyspark.sql.types import DataType

from loanmart.frames import quoted_col
from loanmart.functions.inference import (
    STRING_TYPE,
    compatible_type_mask,
    narrowest_type_name,
)
from loanmart.schemas import DECLARED_COLUMNS
from loanmart.sources.folders import Folder
from loanmart.sources.snapshots import SnapshotManifest, SnapshotStore

_TYPE_CACHE_FILE = "_fitting_types.json"


def infer_undeclared_types(
    bronze: SnapshotStore, exclude: Collection[str] = ()
) -> dict[str, DataType]:
    """Infer a type for each undeclared string column not in `exclude`, across all of bronze.

    A column's scan stops at the first value that can only be a string, and the column is omitted.
    """
    manifests = bronze.receipts(bronze.dates())
    df = bronze.scan(manifests)
    column_names = [
        name
        for name, dtype in df.dtypes
        if dtype == STRING_TYPE
        and name not in (*DECLARED_COLUMNS, *exclude)
        and df.filter(compatible_type_mask(quoted_col(df, name)) == 0).isEmpty()
    ]
    snapshot_masks = (
        _get_candidate_types(bronze, manifests, column_names) if column_names else []
    )

    def infer_type(name: str) -> DataType:
        masks = [
            by_column[name]
            for by_column in snapshot_masks
            if by_column[name] is not None
        ]
        return DataType.fromDDL(
            narrowest_type_name(reduce(and_, masks) if masks else None)
        )

    return {name: infer_type(name) for name in column_names}


def _get_candidate_types(
    bronze: SnapshotStore,
    manifests: Mapping[date, SnapshotManifest],
    column_names: list[str],
) -> list[dict]:
    """Return each column's compatible-type bitmask per snapshot, cached by version to avoid rescans."""
    folder = Folder(bronze.spark, bronze.path)
    cache = folder.read_json(_TYPE_CACHE_FILE) or {}
    cache_keys = {
        day: f"{day} {manifest.version}" for day, manifest in manifests.items()
    }
    snapshot_masks = {
        key: dict.fromkeys(column_names) | cache.get(key, {})
        for key in cache_keys.values()
    }
    uncached = {
        day: manifests[day]
        for day, key in cache_keys.items()
        if snapshot_masks[key] != cache.get(key)
    }
    df = bronze.scan(uncached)
    if present_columns := [name for name in column_names if name in df.columns]:
        mask_exprs = [
            bit_and(compatible_type_mask(quoted_col(df, name)))
            for name in present_columns
        ]
        for day, *masks in df.groupBy("snapshot_date").agg(*mask_exprs).collect():
            snapshot_masks[cache_keys[day]].update(zip(present_columns, masks))
    folder.write_text(_TYPE_CACHE_FILE, json.dumps(snapshot_masks), replace=True)
    return list(snapshot_masks.values())
