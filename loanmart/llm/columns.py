"""Helpers for reading text columns and adding result columns without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, sha2, substring, unhex

from loanmart.frames import quoted_col

_PASSTHROUGH_PREFIX = "carried"


def clean_text_col(rows: DataFrame, col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(rows, col_name).cast("string"), lit("")))


def utf8_bytes_col(rows: DataFrame, col_name: str) -> Column:
    """Return the column as UTF-8 bytes, treating nulls as empty."""
    return coalesce(quoted_col(rows, col_name).cast("string"), lit("")).cast("binary")


def text_digest(text: Column) -> Column:
    """Return a deterministic 128-bit hash of the text for use as a join key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def select_with_passthrough(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Select `working_cols` along with the input columns, which are aliased to avoid collisions."""
    aliases = (
        f"{_PASSTHROUGH_PREFIX} {index} {name}"
        for index, name in enumerate(rows.columns)
    )
    return rows.select("*", *working_cols.values()).toDF(*aliases, *working_cols)


def get_passthrough_names(df: DataFrame) -> dict[str, str]:
    """Map each alias assigned by `select_with_passthrough` to its original column name."""
    aliases = [
        name for name in df.columns if name.startswith(f"{_PASSTHROUGH_PREFIX} ")
    ]
    return {alias: alias.split(" ", 2)[2] for alias in aliases}


def get_passthrough_alias(df: DataFrame, original_name: str) -> str | None:
    """Return the passthrough alias of an input column, or None if there was no such column."""
    name_pairs = get_passthrough_names(df).items()
    return next(
        (alias for alias, name in name_pairs if name.lower() == original_name.lower()),
        None,
    )


def restore_with_results(df: DataFrame, *results: Column | str) -> DataFrame:
    """Restore the original column names and add `results`, replacing same-named columns."""
    original_names = get_passthrough_names(df)
    selected_df = df.select(
        *(quoted_col(df, alias) for alias in original_names), *results
    )
    result_cols = {
        name.lower(): selected_df[name]
        for name in selected_df.columns[len(original_names) :]
    }
    restored_cols = [
        result_cols.pop(
            original_name.lower(), quoted_col(selected_df, alias).alias(original_name)
        )
        for alias, original_name in original_names.items()
    ]
    return selected_df.select(*restored_cols, *result_cols.values())
