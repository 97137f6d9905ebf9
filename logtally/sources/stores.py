"""Document stores that hold counts in named indices, backed by Elasticsearch or a directory.

Both route writes by the ``index_name`` column and are queried by index pattern and time range.
"""

import json
import urllib.error
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.functions.utc import Instant, at, instant
from logtally.operators.counts import to_documents
from logtally.operators.documents import filter_by_index_pattern
from logtally.sources.tables import SnapshotTable

CONNECTOR = "org.elasticsearch.spark.sql"
SEARCH_PORT = 9200

_TIMEOUT_SECONDS = 30
_STORE_MARKER = "_documents"
_MEASURES = ("error_count", "request_count")
_FIELDS = ("doc_id", "index_name", "window_start", "window_end", "service")
_DOCUMENT_SCHEMA = (
    "doc_id bigint, index_name string, window_start timestamp, window_end timestamp, service string, "
    "error_count bigint, request_count bigint"
)


@dataclass(frozen=True)
class SearchServer:
    """An Elasticsearch server. Reads and writes require the elasticsearch-spark package on the classpath."""

    host: str
    port: int

    def options(self, resource: str) -> dict[str, str]:
        """Return the connector options for accessing the given indices."""
        return {
            "es.nodes": self.host,
            "es.port": str(self.port),
            "es.nodes.wan.only": "true",
            "es.resource": resource,
        }

    def write_options(self, resource: str) -> dict[str, str]:
        """Return the connector options for inserting or replacing documents by ``document_id``."""
        return self.options(resource) | {
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id,index_name",
        }

    def create_index(self, index: str, long_fields: Sequence[str]) -> None:
        """Create an index for windowed counts if absent, with explicit mappings and ``long_fields`` as longs."""
        types = {
            "window_start": "date",
            "window_end": "date",
            "service": "keyword",
        } | dict.fromkeys(long_fields, "long")
        if self.call("GET", index) is None:
            self.call(
                "PUT",
                index,
                {
                    "mappings": {
                        "properties": {f: {"type": dtype} for f, dtype in types.items()}
                    }
                },
            )

    def call(self, method: str, resource: str, body: dict | None = None) -> dict | None:
        """Send an HTTP request and return the parsed JSON response, or None if a GET returns 404."""
        request = urllib.request.Request(
            f"http://{self.host}:{self.port}/{quote(resource, safe='/*')}",
            None if body is None else json.dumps(body).encode(),
            {"Content-Type": "application/json"},
            method=method,
        )
        try:
            with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if method == "GET" and error.code == HTTPStatus.NOT_FOUND:
                return None
            raise


@dataclass(frozen=True)
class SearchStore:
    """A document store backed by Elasticsearch indices."""

    spark: SparkSession
    server: SearchServer

    def exists(self) -> bool:
        """Always return True, since a server needs no initialization."""
        return True

    def load(self, documents: DataFrame) -> None:
        """Write documents to their indices. Reloading the same documents is idempotent."""
        for (index,) in documents.select("index_name").distinct().toLocalIterator():
            self.server.create_index(index, ["doc_id", *_MEASURES])
        keyed_df = to_documents(_conform_to_schema(documents)).withColumn(
            "document_id", F.col("doc_id")
        )
        keyed_df.write.format(CONNECTOR).options(
            **self.server.write_options("{index_name}")
        ).mode("append").save()

    def read(
        self,
        pattern: str,
        measure: str,
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Read documents from matching indices with a non-null ``measure`` and ``window_start`` in [start, end].

        An index with a matching alias is reported under that alias. Indices from earlier monitor runs are excluded.
        """
        indices = {}
        for index, details in (
            self.server.call("GET", f"{pattern}/_alias") or {}
        ).items():
            matching_aliases = [
                alias for alias in details["aliases"] if index.endswith(f"-{alias}")
            ]
            if matching_aliases or not index.startswith("run-"):
                indices[index] = max(matching_aliases, key=len, default=index)
        if not indices:
            raise FileNotFoundError(f"no index on {self.server.host} matches {pattern}")
        time_range = {"gte": start, "lte": end}
        bounds = {
            op: instant(time).isoformat(timespec="milliseconds")
            for op, time in time_range.items()
            if time
        }
        query = {"range": {"window_start": bounds}} if bounds else {"match_all": {}}
        options = {"es.query": json.dumps({"query": query}), "es.read.metadata": "true"}
        hits_df = (
            self.spark.read.format(CONNECTOR)
            .options(**self.server.options(",".join(indices)), **options)
            .load()
        )
        alias_map = F.map_from_arrays(
            F.lit(list(indices)), F.lit(list(indices.values()))
        )
        documents = _conform_to_schema(
            hits_df.withColumn("index_name", alias_map[F.col("_metadata")["_index"]])
        )
        # The monitor stores a single version of each window and does not set doc_id.
        return _filter_documents(documents.fillna({"doc_id": 0}), measure, start, end)


class FolderStore:
    """A document store backed by Parquet, partitioned by index so that reads prune unrequested indices."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _DOCUMENT_SCHEMA)

    def exists(self) -> bool:
        """Return whether documents have ever been loaded into the directory."""
        return self._table.root.has(_STORE_MARKER)

    def load(self, documents: DataFrame) -> None:
        """Overwrite the store with the given documents."""
        self._table.replace(_conform_to_schema(documents), partition_by=["index_name"])
        self._table.root.mark(_STORE_MARKER)

    def read(
        self,
        pattern: str,
        measure: str,
        start: Instant | None = None,
        end: Instant | None = None,
    ) -> DataFrame:
        """Read documents from matching indices with a non-null ``measure`` and ``window_start`` in [start, end]."""
        return _filter_documents(
            filter_by_index_pattern(self._table.read(), pattern), measure, start, end
        )


def open_store(spark: SparkSession, location: str) -> SearchStore | FolderStore:
    """Return the store for an ``es://host[:port]`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme != "es":
        return FolderStore(spark, location)
    if not url.hostname:
        raise ValueError(f"expected es://host:port, got {location}")
    return SearchStore(spark, SearchServer(url.hostname, url.port or SEARCH_PORT))


def _conform_to_schema(documents: DataFrame) -> DataFrame:
    """Cast documents to the document schema, filling missing columns with null."""
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    filled_df = documents.withColumns(
        {name: F.lit(None) for name in schema.names if name not in documents.columns}
    )
    return filled_df.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def _filter_documents(
    documents: DataFrame, measure: str, start: Instant | None, end: Instant | None
) -> DataFrame:
    if start:
        documents = documents.filter(F.col("window_start") >= at(start))
    if end:
        documents = documents.filter(F.col("window_start") <= at(end))
    return documents.filter(F.col(measure).isNotNull()).select(*_FIELDS, measure)
