"""Bronze layer: raw source rows, organised by snapshot date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from loanmart.frames import snapshot_date_in
from loanmart.functions.parsing import parse_arrival, parse_date
from loanmart.schemas import DECLARED_COLUMNS, SchemaError

ARRIVAL_COLUMN = "received_at"


def normalize_source(source: DataFrame) -> DataFrame:
    """Lowercase declared column names, cast those columns to string, and null out empty strings.

    Columns are matched case-insensitively and in any order. Undeclared columns pass through,
    except that a string `received_at` is parsed as a timestamp.
    """
    lowercase_cols = [name.lower() for name in source.columns]
    if invalid_cols := [
        name for name in DECLARED_COLUMNS if lowercase_cols.count(name) != 1
    ]:
        raise SchemaError(
            f"the source must have exactly one column each for {', '.join(invalid_cols)}"
        )
    known_cols = (*DECLARED_COLUMNS, ARRIVAL_COLUMN)
    renamed = source.toDF(
        *[n.lower() if n.lower() in known_cols else n for n in source.columns]
    )
    non_string_cols = [
        name
        for name, dtype in renamed.dtypes
        if name in DECLARED_COLUMNS and dtype != "string"
    ]
    conversions = {name: renamed[name].cast("string") for name in non_string_cols}
    if _has_string_arrival_column(source):
        conversions[ARRIVAL_COLUMN] = parse_arrival(renamed[ARRIVAL_COLUMN])
    return renamed.withColumns(conversions).replace("", None)


def has_unparseable_arrival(source: DataFrame) -> Column:
    """Flag rows whose `received_at` is a non-empty string that cannot be parsed as a timestamp."""
    if not _has_string_arrival_column(source):
        return lit(False)
    return (source[ARRIVAL_COLUMN] != "") & parse_arrival(
        source[ARRIVAL_COLUMN]
    ).isNull()


def _has_string_arrival_column(source: DataFrame) -> bool:
    return (ARRIVAL_COLUMN, "string") in [
        (name.lower(), dtype) for name, dtype in source.dtypes
    ]


def to_bronze(source: DataFrame) -> DataFrame:
    """Apply `normalize_source` and parse `snapshot_date`. A null date means no snapshot."""
    return normalize_source(source).withColumn(
        "snapshot_date", parse_date(col("snapshot_date"))
    )


def filter_by_snapshot_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the rows whose `snapshot_date` is in `dates`."""
    return df.filter(snapshot_date_in(dates))
