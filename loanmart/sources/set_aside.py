"""Quarantine storage for rows that a job rejected, kept for later inspection."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineTable:
    """A Parquet table of the rows rejected by a single run."""

    path: str
    row_count: int


def quarantine_rows(df: DataFrame, folder: str, description: str) -> QuarantineTable:
    """Write `df` to a new per-run table under `folder` and log its row count and path."""
    path = f"{folder}/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    row_count = observation.get["rows"]
    log.log(
        logging.WARNING if row_count else logging.INFO,
        "%d %s, see %s",
        row_count,
        description,
        path,
    )
    return QuarantineTable(path, row_count)
