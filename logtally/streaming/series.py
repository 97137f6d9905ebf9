"""Streaming jobs that maintain aggregates per service and time window."""

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.folders import escape_glob
from logtally.functions.grading import error_rate_columns
from logtally.functions.utc import HOUR, MINUTE
from logtally.operators.counts import traffic_aggs
from logtally.operators.documents import DOCUMENT_KEY, get_current_versions
from logtally.operators.events import decode
from logtally.operators.latency import PERCENTILES, filter_valid_latencies
from logtally.schema import MESSAGE_ID, MESSAGE_ORDER, WINDOW_KEY
from logtally.sources.tables import HistoryTable, UpsertTable
from logtally.streaming.running import StreamJob, write_batches, write_changes
from logtally.streaming.windows import (
    Tolerance,
    aggregate_windows,
    all_events,
    count_requests_and_errors,
    count_windows,
    error_events,
    assign_windows,
)

_WINDOW_COLUMNS = "window_start timestamp, service string"
_COUNT_COLUMNS = "request_count bigint, error_count bigint"


@dataclass
class WindowJob(StreamJob):
    """Maintains one row per window and service, upserting it whenever its values change."""

    tolerance: Tolerance = Tolerance()
    value_columns: ClassVar[str]

    @abstractmethod
    def windows(self, messages: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with ``window_start``, ``service`` and the value columns."""

    @cached_property
    def table(self) -> UpsertTable:
        """The output table of window aggregates."""
        schema = f"{_WINDOW_COLUMNS}, {self.value_columns}"
        return UpsertTable(
            self.spark, f"{self.folder}/windows", schema, WINDOW_KEY, "window_start"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return write_changes(self.windows(stream), self.table.create().upsert)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass
class SlidingErrorRate(WindowJob):
    """Computes each service's error rate over a sliding window (by default five minutes, sliding every minute)."""

    window_seconds: int = 5 * MINUTE
    slide_seconds: int = MINUTE
    value_columns = "events bigint, errors bigint, error_rate double, alarm boolean"

    def windows(self, messages: DataFrame) -> DataFrame:
        events = self.tolerance.watermark(all_events(messages))
        counts = aggregate_windows(
            events, traffic_aggs(), self.window_seconds, self.slide_seconds
        )
        return counts.select("*", *error_rate_columns("errors", "events"))


@dataclass
class HourlyLatency(WindowJob):
    """Computes approximate latency percentiles per service and hour.

    State holds a quantile sketch rather than raw latencies. An estimate's rank error is at most
    ``1 / accuracy`` of the hour's request count.
    """

    accuracy: int = 1000
    value_columns = "timed bigint, " + ", ".join(
        f"p{percentile}_ms int" for percentile in PERCENTILES
    )

    def windows(self, messages: DataFrame) -> DataFrame:
        events = self.tolerance.watermark(filter_valid_latencies(decode(messages)))
        percentiles = F.percentile_approx(
            "response_time_ms", [p / 100 for p in PERCENTILES], self.accuracy
        )
        hourly_stats = aggregate_windows(
            events, [F.count("*").alias("timed"), percentiles.alias("ms")], HOUR
        )
        return hourly_stats.withColumns(
            {f"p{p}_ms": F.col("ms")[i] for i, p in enumerate(PERCENTILES)}
        )


@dataclass
class DeduplicatedCounts(WindowJob):
    """Counts requests and errors after deduplicating redelivered messages.

    A message ID stays in state until its window closes; duplicates arriving after that are dropped as late.
    """

    value_columns = _COUNT_COLUMNS

    def windows(self, messages: DataFrame) -> DataFrame:
        # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first. Otherwise
        # every copy of a repeatedly redelivered message would be shuffled to a single task.
        def deduplicate_arrow_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grouped = pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                )
                yield from grouped.aggregate([]).to_batches()

        events = all_events(messages).select(
            *MESSAGE_ORDER, "event_time", "service", "level"
        )
        locally_deduped = events.mapInArrow(deduplicate_arrow_batches, events.schema)
        deduped = assign_windows(
            self.tolerance.watermark(locally_deduped)
        ).dropDuplicates([*MESSAGE_ID, "window"])
        return count_requests_and_errors(deduped)


@dataclass
class CountVersions(StreamJob):
    """Writes a window's running error count to an append-only changelog whenever the count changes."""

    tolerance: Tolerance = Tolerance()

    @cached_property
    def history(self) -> HistoryTable:
        """The changelog table, with one append per batch that changed a count."""
        schema = f"batch_id bigint, {_WINDOW_COLUMNS}, error_count bigint"
        return HistoryTable(self.spark, f"{self.folder}/history", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            self.history.append(
                changes.withColumn("batch_id", F.lit(batch_id)), batch_id
            )

        errors = self.tolerance.watermark(error_events(stream))
        return write_changes(count_windows(errors, "error_count"), process_batch)

    def read(self) -> DataFrame:
        return self.history.read()


@dataclass
class ClosedWindows(StreamJob):
    """Appends each window's final counts exactly once, after the watermark passes the window end."""

    tolerance: Tolerance = Tolerance()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = count_requests_and_errors(self.tolerance.watermark(all_events(stream)))
        sink = (
            counts.drop("window_end").writeStream.outputMode("append").format("parquet")
        )
        return sink.option("path", f"{self.folder}/windows")

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{_WINDOW_COLUMNS}, {_COUNT_COLUMNS}")
        return reader.parquet(escape_glob(f"{self.folder}/windows"))


@dataclass
class CurrentCounts(StreamJob):
    """Upserts a stream of error count documents into a table of each window's current count.

    The document with the highest ``doc_id`` is kept regardless of arrival order, so the query is stateless.
    """

    @cached_property
    def table(self) -> UpsertTable:
        """The output table, with one row per index, window and service."""
        schema = (
            f"index_name string, {_WINDOW_COLUMNS}, window_end timestamp, doc_id bigint, "
            "error_count bigint"
        )
        path = f"{self.folder}/current"
        return UpsertTable(
            self.spark, path, schema, DOCUMENT_KEY, "window_start", version="doc_id"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        table = self.table.create()
        return write_batches(
            stream,
            lambda batch_df, batch_id: table.upsert(
                get_current_versions(batch_df), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()
