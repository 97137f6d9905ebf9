"""Discover the built-in queries and the reference SQL used to verify them."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from logtally import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    queries = {}
    for module_info in iter_modules(plans.__path__):
        if module_info.ispkg:
            module = import_module(f"{plans.__name__}.{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that computes the query's expected result, or None if there is none.

    The SQL reads views named after the input tables. Result timestamps are timezone-naive UTC.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return (
        expand_sql_fragments(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the contents of ``fragments/name.sql``."""

    def load_fragment(match: re.Match) -> str:
        sql_file = resources.files(plans) / "fragments" / f"{match[1]}.sql"
        return expand_sql_fragments(sql_file.read_text(encoding="utf-8"))

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
