"""Pure-Python table access and helpers for brute-force reference implementations in tests."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime
from functools import cache
from types import SimpleNamespace

from logtally.plans.index import expand_sql_fragments
from tests.comparing import connect_duckdb, rows


@cache
def fetch(data_dir: str, relation: str) -> list[SimpleNamespace]:
    """The rows of a table, or of a SQL fragment such as ``{{timed_logs}}``, as DuckDB reads them."""
    with connect_duckdb(data_dir) as connection:
        table = connection.sql(
            expand_sql_fragments(f"SELECT * FROM {relation}")
        ).to_arrow_table()
    return [
        SimpleNamespace(**dict(zip(table.column_names, row))) for row in rows(table)
    ]


def group_by(items: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group items by the result of ``key``."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def truncate_to_minute(timestamp: datetime) -> datetime:
    """Truncate a timestamp to the start of its minute."""
    return timestamp.replace(second=0, microsecond=0)


def percentile(values: Iterable[int], percent: int) -> int:
    """Return the nearest-rank percentile of the values."""
    sorted_values = sorted(values)
    return sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Find connected components using breadth-first search."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier))
            & unvisited
        ):
            unvisited -= frontier
            component |= frontier
        result.append(component)
    return result
