"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanmart.queries.catalog import with_common_tables
from loanmart.sources.tables import INPUT_TABLES


def values(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct combination of values in the given columns (default: all)."""
    table = df.select(*columns or df.columns).toArrow()
    return Counter(tuple(row.values()) for row in table.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the mtime of every file under a directory, for asserting that nothing changed."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and the shared CTEs."""
    return _execute_duckdb(with_common_tables(sql), data_dir).to_pylist()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, normalized types and unordered rows, with a 1e-9 float tolerance."""
    actual = result_df.toArrow()
    expected = _execute_duckdb(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(t.to_pylist(), key=_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _execute_duckdb(sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    """Return the type name, ignoring integer width since DuckDB widens sums and differences."""
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    is_integral = pa.types.is_integer(data_type) or data_type == pa.decimal128(38, 0)
    return "whole number" if is_integral else str(data_type)


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    floats = [
        f"{value + 0.0:.9g}" for value in row.values() if isinstance(value, float)
    ]
    return non_floats, floats


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
