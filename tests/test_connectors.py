"""Tests for Kafka and Elasticsearch connector requests. All hosts are fake and no server is required."""

import io
import json
import urllib.error
import urllib.request
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter

from logtally.operators.counts import error_counts
from logtally.sources.results import (
    ResultFolder,
    SearchIndex,
    open_target,
    read_results,
)
from logtally.sources.stores import open_store
from logtally.sources.topics import FolderTopic, KafkaTopic, open_topic
from logtally.streaming.monitor import MonitorConfig, read_counts
from tests import made_up
from tests.comparing import records, rows
from tests.made_up import make_event, timestamp_at


class SearchStub:
    """Stub for ``urlopen`` that handles Elasticsearch index and alias requests."""

    def __init__(self):
        self.indices, self.aliased = {}, set()

    def __call__(self, request, timeout):
        resource = request.selector.lstrip("/")
        response = {"acknowledged": True}
        if resource.startswith("_alias/"):
            response = dict.fromkeys(self.aliased)
        elif resource.endswith("/_alias"):
            aliases = {
                index: {"error-counts": {}} if index in self.aliased else {}
                for index in self.indices
            }
            response = {
                index: {"aliases": index_aliases}
                for index, index_aliases in aliases.items()
            }
        elif request.method == "GET":
            response = self.indices.get(resource)
        elif request.method == "PUT":
            assert resource not in self.indices
            self.indices[resource] = json.loads(request.data)
        else:
            assert (request.method, resource) == ("POST", "_aliases")
            for action in json.loads(request.data)["actions"]:
                for operation, params in action.items():
                    getattr(self.aliased, operation)(params["index"])
        if not response:
            raise urllib.error.HTTPError(request.full_url, 404, "not found", None, None)
        return io.BytesIO(json.dumps(response).encode())


def test_uri_scheme_selects_connector(spark):
    assert open_topic("kafka://one:9092,two:9092/logs") == KafkaTopic(
        "one:9092,two:9092", "logs"
    )
    assert open_topic("hdfs:///logs") == FolderTopic("hdfs:///logs")
    assert open_target(spark, "es://search/errors", "n") == SearchIndex(
        "search", 9200, "errors", "n"
    )
    assert open_target(spark, "hdfs:///errors", "n") == ResultFolder(
        spark, "hdfs:///errors", "n"
    )
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://one:9092")
    with pytest.raises(ValueError, match="es://"):
        open_target(spark, "es://search", "n")


def test_kafka_stream_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    session = Mock()
    options = session.readStream.format("kafka").options
    options().load.return_value = spark.createDataFrame(
        [(None, b"{}", "logs", 3, 9, made_up.START_TIME)], schema
    )

    topic = open_topic(
        "kafka://one:9092/logs?kafka.security.protocol=SSL", max_per_batch=500
    )
    connection = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
    }
    assert rows(topic.read_stream(session)) == [(3, 9, timestamp_at(0), b"{}")]
    assert options.call_args.kwargs == {
        **connection,
        "subscribe": "logs",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options() == {**connection, "topic": "logs", "kafka.acks": "all"}


def test_each_run_creates_index_with_mappings_and_swaps_alias(monkeypatch):
    stub = SearchStub()
    monkeypatch.setattr(urllib.request, "urlopen", stub)
    target = SearchIndex("search", 9200, "error-counts", "error_count")
    assert target.last_run() == 0
    for run in (1, 1, 2):
        assert target.open_run(run).last_run() == run
    assert stub.aliased == {"run-000002-error-counts"} and len(stub.indices) == 2
    properties = stub.indices["run-000002-error-counts"]["mappings"]["properties"]
    assert [field["type"] for field in properties.values()] == [
        "date",
        "date",
        "keyword",
        "long",
    ]


def test_document_id_depends_only_on_window_and_service(spark):
    target = SearchIndex("search", 9200, "error-counts", "error_count")
    events = [
        make_event(1, None),
        make_event(1, "null"),
        make_event(1, ""),
        make_event(11, ""),
    ]
    original_docs, doubled_docs = (
        records(target.documents(error_counts(made_up.logs(spark, *events * n))))
        for n in (1, 2)
    )
    id_column = target.write_options()["es.mapping.id"]
    assert len({row[id_column] for row in original_docs + doubled_docs}) == len(events)
    assert original_docs[0]["window_start"] == "2024-03-04T00:00:00.000Z"
    assert original_docs[0]["window_end"] == "2024-03-04T00:00:10.000Z"


def test_reads_series_by_index_pattern_and_time_range(spark, monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", SearchStub())
    session = Mock()
    with pytest.raises(FileNotFoundError):
        read_results(session, "es://search/*counts*", "error_count")
    target = (
        SearchIndex("search", 9200, "error-counts", "error_count")
        .open_run(1)
        .open_run(2)
    )
    target.server.create_index("error-counts-site", ["error_count"])

    start = made_up.START_TIME
    next_day = made_up.START_TIME.replace(day=5)
    latest_run_metadata = {"_index": "run-000002-error-counts"}
    site_metadata = {"_index": "error-counts-site"}
    hits = [
        (start, None, 3, latest_run_metadata),
        (next_day, None, 4, latest_run_metadata),
        (start, 8, 5, site_metadata),
        (start, 7, 9, site_metadata),
    ]
    options = session.read.format("connector").options
    schema = "window_start timestamp, doc_id long, error_count long, _metadata map<string, string>"
    options().load.return_value = spark.createDataFrame(hits, schema)

    series = read_results(
        session, "es://search/*counts*", "error_count", [date(2024, 3, 4)]
    )
    assert rows(series.select("index_name", "error_count")) == [
        ("error-counts", 3),
        ("error-counts-site", 5),
    ]
    read_options = options.call_args.kwargs
    assert read_options["es.resource"] == "run-000002-error-counts,error-counts-site"
    bounds = {
        "gte": "2024-03-04T00:00:00.000+00:00",
        "lte": "2024-03-04T23:59:59.999+00:00",
    }
    assert json.loads(read_options["es.query"]) == {
        "query": {"range": {"window_start": bounds}}
    }
    counts = read_counts(
        session, MonitorConfig("topic", "es://search/error-counts", None, "checkpoint")
    )
    assert rows(counts.select("series", "events")) == [
        ("errors", 3),
        ("errors", 4),
        ("errors", 5),
    ]


def test_load_creates_mappings_and_routes_documents_by_index_name(spark, monkeypatch):
    stub = SearchStub()
    monkeypatch.setattr(urllib.request, "urlopen", stub)
    documents = made_up.make_dataframe(
        spark,
        "error_count_docs",
        [{"index_name": name} for name in ("one", "two", "one")],
    )
    with patch.object(DataFrameWriter, "options") as options:
        open_store(spark, "es://search").load(documents)
    assert stub.indices.keys() == {"one", "two"}
    assert stub.indices["one"]["mappings"]["properties"]["error_count"] == {
        "type": "long"
    }
    assert options.call_args.kwargs["es.resource"] == "{index_name}"


def test_read_tail_scans_only_last_minute_when_it_has_enough_messages(spark):
    session = Mock()
    schema = "value binary, partition int, offset long, timestamp timestamp"
    options = session.read.format("kafka").options
    options.return_value.load.return_value = spark.createDataFrame(
        [(b"{}", 0, 1, made_up.START_TIME)] * 2, schema
    )
    with patch("time.time", return_value=1000):
        for size, expected_start in ((2, "940000"), (3, None)):
            KafkaTopic("one:9092", "logs").read_tail(session, size)
            assert options.call_args.kwargs.get("startingTimestamp") == expected_start
