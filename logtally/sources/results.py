"""Sinks for the monitor's windowed counts: a result directory or an Elasticsearch index.

Both store one table per monitor run and expose only the latest to readers. Starting a new run therefore
resets the results atomically, and a mistyped location cannot destroy existing data.
"""

import posixpath
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder
from logtally.operators.counts import to_documents
from logtally.operators.documents import get_current_versions
from logtally.schema import WINDOW_KEY, count_schema
from logtally.sources.stores import CONNECTOR, SEARCH_PORT, SearchServer, open_store
from logtally.sources.tables import UpsertTable

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)")


def run_name(run_number: int) -> str:
    """Return the name used for a run's directories and indices."""
    return f"run-{run_number:06d}"


def get_latest_run_number(names: Collection[str]) -> int:
    """Return the highest run number among names with a run prefix, or 0 if there are none."""
    return max(
        (int(match[1]) for name in names if (match := _RUN_NAME_PATTERN.match(name))),
        default=0,
    )


def get_previous_runs(names: Collection[str]) -> list[str]:
    """Return the run directory names in order, excluding the latest."""
    return sorted(filter(_RUN_NAME_PATTERN.fullmatch, names))[:-1]


@dataclass(frozen=True)
class ResultFolder:
    """Windowed counts stored in Parquet, with one row per window and service."""

    spark: SparkSession
    path: str
    measure: str

    def last_run(self) -> int:
        """Return the number of the run visible to readers, or 0 if there is none."""
        return get_latest_run_number(Folder(self.spark, self.path).names())

    def open_run(self, run_number: int) -> UpsertTable:
        """Create the run's table if absent, and return it for writing."""
        return self._table(run_number).create()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current counts, optionally filtered to the given days."""
        return self._table(self.last_run()).read(days)

    def _table(self, run_number: int) -> UpsertTable:
        path = f"{self.path}/{run_name(run_number)}"
        return UpsertTable(
            self.spark, path, count_schema(self.measure), WINDOW_KEY, "window_start"
        )


@dataclass(frozen=True)
class SearchIndex:
    """Windowed counts stored in Elasticsearch. Requires the elasticsearch-spark package on the classpath.

    ``name`` is an alias for the latest run's index, so it must not collide with an index name.
    """

    host: str
    port: int
    name: str
    measure: str

    @property
    def server(self) -> SearchServer:
        """The server that hosts the index."""
        return SearchServer(self.host, self.port)

    def last_run(self) -> int:
        """Return the number of the run visible to readers, or 0 if there is none."""
        return get_latest_run_number(self._aliased())

    def open_run(self, run_number: int) -> "SearchIndex":
        """Create the run's index with explicit mappings if absent, and point the alias at it."""
        index = f"{run_name(run_number)}-{self.name}"
        self.server.create_index(index, [self.measure])
        actions = [
            {"remove": {"index": old, "alias": self.name}}
            for old in self._aliased()
            if old != index
        ]
        self.server.call(
            "POST",
            "_aliases",
            {"actions": [*actions, {"add": {"index": index, "alias": self.name}}]},
        )
        return self

    def write_options(self) -> dict[str, str]:
        """Return the connector's write options. Updated counts overwrite old ones by document ID."""
        return self.server.write_options(self.name)

    def documents(self, counts: DataFrame) -> DataFrame:
        """Convert counts to documents, with an ID that distinguishes a null service from any named one."""
        document_id = F.sha2(F.to_json(F.struct(*WINDOW_KEY)), 256)
        return to_documents(counts).withColumn("document_id", document_id)

    def upsert(self, counts: DataFrame, batch_id: int) -> None:
        """Upsert changed counts. Replaying a batch is idempotent because it rewrites the same documents."""
        writer = self.documents(counts).write.format(CONNECTOR)
        writer.options(**self.write_options()).mode("append").save()

    def _aliased(self) -> list[str]:
        return list(self.server.call("GET", f"_alias/{self.name}") or {})


Target = ResultFolder | SearchIndex


def open_target(spark: SparkSession, location: str, measure: str) -> Target:
    """Return the sink for an ``es://host[:port]/name`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme != "es":
        return ResultFolder(spark, location, measure)
    name = url.path.strip("/")
    if not url.hostname or not name:
        raise ValueError(f"expected es://host:port/name, got {location}")
    return SearchIndex(url.hostname, url.port or SEARCH_PORT, name, measure)


def read_results(
    spark: SparkSession,
    pattern: str,
    measure: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read current counts from all sources matching a pattern like ``/results/errors*`` or ``es://host/errors*``.

    Sources are result directories or document store indices. ``index_name`` identifies each row's
    source, and rows are not deduplicated across sources. ``days`` must be consecutive.
    """
    parent, name_pattern = posixpath.split(pattern.rstrip("/"))
    if (store := open_store(spark, parent or ".")).exists():
        time_range = (
            (f"{min(days)}T00:00", f"{max(days)}T23:59:59.999999")
            if days
            else (None, None)
        )
        counts = get_current_versions(store.read(name_pattern, measure, *time_range))
        return counts.select(
            "window_start", "window_end", "service", measure, "index_name"
        )
    parent_dir = Folder(spark, parent or ".")
    names = [name for name in parent_dir.names() if fnmatchcase(name, name_pattern)]
    if not names:
        raise FileNotFoundError(f"no result folder matches {pattern}")
    result_dfs = (
        ResultFolder(spark, (parent_dir / name).path, measure)
        .read(days)
        .withColumn("index_name", F.lit(name))
        for name in names
    )
    return reduce(DataFrame.unionByName, result_dfs)
