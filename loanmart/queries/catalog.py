"""Discover the predefined queries and load their SQL equivalents."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every query subpackage, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules([str(_QUERIES_DIR)]):
        if module_info.ispkg:
            module = import_module(f"{__package__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for `query`, or None if it has no `.sql` file.

    The statement expects each input table to be registered as a view of the same name.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_common_tables(sql_path.read_text()) if sql_path.exists() else None


def with_common_tables(sql: str) -> str:
    """Prepend the CTEs from `common_tables.sql`, such as `silver`, so `sql` can reference them."""
    cast_template, arrears_template = (
        _load_sql_template(name) for name in ("typed_columns", "arrears_columns")
    )
    fragments = {}
    for source in ("loan_ledger", "ledger_corrections", "file_records"):
        fragments[f"typed_{source}"] = typed_sql = cast_template.substitute(
            source=source
        )
        fragments[f"silver_{source}"] = arrears_template.substitute(typed=typed_sql)
    return f"{_load_sql_template('common_tables').substitute(fragments)}SELECT * FROM (\n{sql})"


def _load_sql_template(name: str) -> Template:
    return Template((_QUERIES_DIR / f"{name}.sql").read_text())
