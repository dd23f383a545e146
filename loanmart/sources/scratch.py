"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from loanmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_by_table: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted on application exit."""
    return _create_folder(spark).path


def _create_folder(spark: SparkSession) -> Folder:
    folder = Folder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/loanmart-{uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the planner the
    actual size: a later join broadcasts the table only if it is under Spark's broadcast threshold,
    and is otherwise a shuffle join whose skewed partitions adaptive query execution can split.
    """
    folder = _create_folder(df.sparkSession)
    df.write.parquet(f"{folder.path}/rows")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _folders_by_table[table] = folder
    _working_tables.get([]).append(table)
    return table


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables.

    Peak storage for a chain of such steps is that of the largest step, not the sum of all steps.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediate_tables = []
        token = _working_tables.set(intermediate_tables)
        try:
            df = compute(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        result = materialize(df)
        discard(*(table for table in intermediate_tables if table in _folders_by_table))
        return result

    return wrapper


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _folders_by_table.pop(table).remove_temporary()
