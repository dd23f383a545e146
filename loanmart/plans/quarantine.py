"""Split the source into valid rows and quarantined rows that cannot be cast without data loss."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from loanmart.operators.source_audits import with_faulty_columns
from loanmart.session import with_settings

log = logging.getLogger(__name__)

# Each task keeps one writer open per `verdict` partition. Spark falls back to sorting at this limit.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class ValidationResult:
    """The stored passed and quarantined tables, which together contain every source row."""

    passed: DataFrame
    quarantined: DataFrame


def validate_source(source: DataFrame, path: str) -> ValidationResult:
    """Write `<path>/verdict=passed` and `<path>/verdict=quarantined` in one pass over the source.

    `path` must not exist. Raises `RuntimeError` if the total row count differs from the source.
    """
    verdict = when(size("faulty_columns") > 0, "quarantined").otherwise("passed")
    validated_df = with_faulty_columns(source).withColumn("verdict", verdict)
    with_settings(validated_df, _UNSORTED_WRITE_SETTINGS).write.partitionBy(
        "verdict"
    ).parquet(str(path))

    stored_df = source.sparkSession.read.schema(validated_df.schema).parquet(str(path))
    counts = dict(stored_df.groupBy("verdict").count().collect())
    if sum(counts.values()) != (source_count := source.count()):
        raise RuntimeError(
            f"the source has {source_count} rows, but {path} holds {counts}"
        )
    log.info(
        "%d of %d source rows are quarantined",
        counts.get("quarantined", 0),
        source_count,
    )
    return ValidationResult(
        passed=stored_df.filter(col("verdict") == "passed").drop(
            "verdict", "faulty_columns"
        ),
        quarantined=stored_df.filter(col("verdict") == "quarantined").drop("verdict"),
    )
