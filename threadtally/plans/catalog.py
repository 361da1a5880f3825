"""Discover named queries and load their SQL equivalents."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from threadtally.plans import (
    archive,
    collection,
    conversations,
    engagement,
    predictions,
    report_steps,
    reports,
    streams,
    writes,
)

_QUERY_MODULES = (
    collection,
    writes,
    archive,
    reports,
    report_steps,
    engagement,
    conversations,
    predictions,
    streams,
)
_SQL_FILES = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent.

    Approximate, model-based, iterative and non-deterministic queries have none.
    """
    return (_SQL_FILES / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's SQL as a single DuckDB statement over views of the export's tables.

    A ``-- uses: a, b`` directive inlines ``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
    """
    sql = (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
