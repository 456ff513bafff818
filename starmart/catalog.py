"""Discover the named queries and load their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from starmart.analytics import queries as analytics
from starmart.incremental import queries as incremental
from starmart.models import queries as models
from starmart.plans import queries as plans
from starmart.quality import queries as quality
from starmart.streaming import queries as streaming

_QUERY_MODULES = (plans, incremental, quality, analytics, streaming, models)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions of each ``queries`` module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str:
    """Load the DuckDB statement in ``name.sql``, which reads the tables of a data directory as views.

    Each ``${other}`` placeholder is expanded recursively to the statement in ``other.sql``.
    """
    for module in _QUERY_MODULES:
        file = resources.files(module.__package__) / f"{name}.sql"
        if file.is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: f"({load_reference_sql(match[1])})",
                file.read_text(encoding="utf-8"),
            )
    raise KeyError(f"No SQL statement is named {name}")


def load_reference_sql_by_query() -> dict[str, str]:
    """Load the reference SQL for every named query that has an exact SQL equivalent."""
    file_names = {
        file.name
        for module in _QUERY_MODULES
        for file in resources.files(module.__package__).iterdir()
    }
    return {
        name: load_reference_sql(name)
        for name in discover_queries()
        if f"{name}.sql" in file_names
    }
