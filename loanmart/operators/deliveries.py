"""Validate and parse ledger files, given as one row per file with header and records in `csv_text`.

Each operator reads the files once and parses them in the scan task. Input partitions are split by
byte size and each file is a single value of bounded size, so no shuffle is needed to balance them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_and,
    col,
    count,
    explode,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    transform,
)

from loanmart.frames import with_column_evaluated_once
from loanmart.functions.csv_text import csv_fields, csv_header, csv_records
from loanmart.functions.inference import compatible_type_mask, narrowest_type_col
from loanmart.functions.parsing import ascii_lower, empty_as_null
from loanmart.schemas import DECLARED_COLUMNS


def with_header_check(files: DataFrame) -> DataFrame:
    """Add each file's `header`, its missing, repeated and extra columns, and an `accepted` flag.

    A file is accepted if its header has every declared column exactly once, in any order and case.
    """
    declared_columns = lit(list(DECLARED_COLUMNS))

    def count_occurrences(name: Column) -> Column:
        return size(F.filter("names", lambda header_name: header_name == name))

    def is_extra(raw_name: Column) -> Column:
        return (raw_name != "") & ~ascii_lower(raw_name).isin(*DECLARED_COLUMNS)

    header_checks = {
        "accepted": _is_accepted(),
        "missing_columns": F.filter(
            declared_columns, lambda name: count_occurrences(name) == 0
        ),
        "repeated_columns": F.filter(
            declared_columns, lambda name: count_occurrences(name) > 1
        ),
        "extra_columns": F.filter("header", is_extra),
    }
    return _with_header(files).withColumns(header_checks).drop("names")


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the rejected files with their full contents and header validation errors."""
    return with_header_check(files).filter(~col("accepted")).drop("accepted")


def build_validation_report(files: DataFrame) -> DataFrame:
    """Report each file's header check and its total and ragged (wrong field count) records."""
    ragged_records = F.filter(
        "records", lambda line: size(csv_fields(line)) != size("header")
    )
    return (
        with_header_check(files)
        .withColumn("records", csv_records(col("csv_text")))
        .select(
            "file_id",
            "accepted",
            "missing_columns",
            "repeated_columns",
            "extra_columns",
            size("records").cast("bigint").alias("record_count"),
            size(ragged_records).cast("bigint").alias("ragged_count"),
        )
    )


def parse_accepted_files(
    files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse all accepted files into source rows, each tagged with its `file_id`.

    `extra_columns` lists the lowercase names of undeclared columns to keep. Columns missing from
    a file or a short record are null, and surplus fields are dropped.
    """
    return _parse_records(files, [*DECLARED_COLUMNS, *extra_columns], explode)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per accepted file and declared column."""
    value = empty_as_null(col("value"))
    # explode_outer emits one null row for a file with no records, keeping it in the output.
    return (
        _parse_records(files, DECLARED_COLUMNS, explode_outer)
        .unpivot("file_id", list(DECLARED_COLUMNS), "column_name", "value")
        .groupBy("file_id", "column_name")
        .agg(
            narrowest_type_col(bit_and(compatible_type_mask(value))).alias(
                "inferred_type"
            ),
            count(value).alias("value_count"),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add each file's original `header` and its lowercase column `names`."""
    files_with_header = with_column_evaluated_once(
        files, "header", csv_header(col("csv_text"))
    )
    return with_column_evaluated_once(
        files_with_header, "names", transform("header", ascii_lower)
    )


def _is_accepted() -> Column:
    matched_names = F.filter("names", lambda name: name.isin(*DECLARED_COLUMNS))
    return sort_array(matched_names) == lit(sorted(DECLARED_COLUMNS))


def _parse_records(
    files: DataFrame, columns: Sequence[str], explode_fn: Callable[[Column], Column]
) -> DataFrame:
    """Extract `columns` from accepted files' records, resolving positions from each file's header."""
    field_indexes = transform(
        lit(list(columns)), lambda name: array_position("names", name) - 1
    )
    projection = [
        get("fields", col("places")[i]).alias(name) for i, name in enumerate(columns)
    ]
    lines = (
        _with_header(files)
        .filter(_is_accepted())
        .withColumn("places", field_indexes.cast("array<int>"))
        .select(
            "file_id", "places", explode_fn(csv_records(col("csv_text"))).alias("line")
        )
    )
    return with_column_evaluated_once(lines, "fields", csv_fields(col("line"))).select(
        "file_id", *projection
    )
