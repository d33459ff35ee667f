"""Discovery of named queries and their reference SQL.

A named query is a public function whose only required parameters are ``spark`` and ``data_dir``.
Its reference SQL, if any, is in ``sql/<function name>.sql`` next to its module. The SQL runs in
DuckDB, reads the input tables by name, and favours clarity over scale; tests compare both results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

QueryFunction = Callable[..., DataFrame]

QUERY_PACKAGES = ("jobs", "plans", "streaming", "models")


def _is_named_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_queries(package: str) -> dict[str, QueryFunction]:
    """Return the named queries defined in a package, keyed by name."""
    modules = pkgutil.iter_modules(
        importlib.import_module(package).__path__, f"{package}."
    )
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(member) and member.__module__ == module.name
        if _is_named_query(member)
    }


def get_named_queries() -> dict[str, QueryFunction]:
    """Return all named queries in the library, keyed by name."""
    package_queries = (
        discover_queries(f"pollhouse.{package}") for package in QUERY_PACKAGES
    )
    return {
        name: query for queries in package_queries for name, query in queries.items()
    }


def get_reference_sql(query: QueryFunction) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
