"""Predefined jobs and reports over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use a
new scratch directory and leave ``data_dir`` untouched. If a query has a plain SQL equivalent, the adjacent
``<NAME>_SQL`` constant holds it in DuckDB's dialect, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if _is_query(name, value)
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(name: str, value: object) -> bool:
    is_public_function = inspect.isfunction(value) and not name.startswith("_")
    return is_public_function and list(inspect.signature(value).parameters) == [
        "spark",
        "data_dir",
    ]
