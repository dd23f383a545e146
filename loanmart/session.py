"""Helpers for creating and cloning Spark sessions and running actions in parallel."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8
# Compressed ledger rows expand to over ten times their on-disk size in a sort or aggregation.
PACKED_SPLIT_BYTES = 16 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with minimal logging for the CLI. The library works with any session."""
    builder = SparkSession.builder.appName("loanmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a clone of its session with `settings` applied."""
    return _transfer_to_session(df, _clone_session(df.sparkSession, settings))


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Run `read_fn` with `settings` applied and bind the result to the unmodified `spark` session.

    File splits follow the settings of the session that opened the files, whichever runs the query.
    """
    return (
        _transfer_to_session(read_fn(_clone_session(spark, settings)), spark)
        if settings
        else read_fn(spark)
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def get_compressed_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return `read_with_settings` overrides that size compressed splits to fit in task memory."""
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(get_max_split_bytes(spark), PACKED_SPLIT_BYTES)
        )
    }


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    clone = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items() - clone.conf.getAll.items()
        if clone.conf.isModifiable(name) or not name.startswith("spark.")
    }
    for name, value in (inherited | dict(settings)).items():
        clone.conf.set(name, value)
    return clone


def _transfer_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    spark = df.sparkSession
    view_name = f"handover_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on every item in a bounded thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
