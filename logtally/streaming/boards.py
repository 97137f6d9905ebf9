"""Streaming jobs that maintain all-time views: counters, the recent feed, liveness and catalog checks.

Each batch writes a full snapshot. Writes are idempotent: the snapshot of a replayed batch already
exists, so nothing is double-counted.
"""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.functions.grading import is_error
from logtally.functions.utc import MICROS_PER_SECOND, MINUTE
from logtally.operators.catalog import with_verdict
from logtally.operators.events import decode, filter_named_services
from logtally.operators.stats import (
    FEED_SIZE,
    to_stats_record,
    to_section_rows,
    build_counters,
    recent,
    with_overall_error_rate,
)
from logtally.schema import (
    ENVELOPE_COLUMNS,
    LOG_COLUMNS,
    LOG_FIELDS,
    MESSAGE_ID,
    MESSAGE_ORDER,
)
from logtally.sources.tables import SnapshotTable
from logtally.streaming.running import StreamJob, write_batches, write_changes

_FEED_SCHEMA = f"place int, {ENVELOPE_COLUMNS}, {LOG_COLUMNS}"
_FEED_ENTRY = (*MESSAGE_ID, "broker_time", *LOG_FIELDS)
_BUCKETS_PER_FEED_ENTRY = 4


@dataclass
class RecentFeed(StreamJob):
    """Maintains a deduplicated feed of the latest messages by broker time."""

    size: int = FEED_SIZE

    @cached_property
    def feed(self) -> SnapshotTable:
        """Per-batch snapshots of the feed."""
        return SnapshotTable(self.spark, f"{self.folder}/feed", _FEED_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.feed.replace(
                _update_feed(self.feed.read(before=batch_id), batch_df, self.size),
                batch_id,
            )

        return write_batches(stream, process_batch)

    def read(self) -> DataFrame:
        return self.feed.read()


@dataclass
class LiveStats(StreamJob):
    """Maintains cumulative counts (overall, by service and by level) along with the latest events.

    A snapshot has one row per counter and per event rather than a single record, so it scales to any
    number of services.
    """

    feed_size: int = FEED_SIZE

    @cached_property
    def snapshots(self) -> SnapshotTable:
        """Per-batch snapshots of the counters and latest events."""
        schema = f"counter string, name string, events bigint, {_FEED_SCHEMA}"
        return SnapshotTable(self.spark, f"{self.folder}/snapshots", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counters = (
                self._counters(before=batch_id)
                .unionByName(build_counters(decode(batch_df)))
                .groupBy("counter", "name")
                .agg(F.sum("events").alias("events"))
            )
            feed = _update_feed(
                self.latest_events(before=batch_id), batch_df, self.feed_size
            )
            self.snapshots.replace(
                counters.unionByName(feed, allowMissingColumns=True), batch_id
            )

        return write_batches(stream, process_batch)

    def read(self) -> DataFrame:
        """Return the counters, with the error rate and alarm flag on the total row."""
        return with_overall_error_rate(self._counters())

    def latest_events(self, before: int | None = None) -> DataFrame:
        """Return the snapshot's events, ranked newest first by ``place``."""
        return (
            self.snapshots.read(before)
            .filter(F.isnull("counter"))
            .select("place", *_FEED_ENTRY)
        )

    def record(self) -> DataFrame:
        """Return the latest snapshot as a single record for a status page to poll."""
        return to_stats_record(*self._newest())

    def sections(self) -> DataFrame:
        """Return the stats record flattened into rows, which scales to any number of services."""
        return to_section_rows(*self._newest())

    def _newest(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest counters and events from the same snapshot, even if batches commit concurrently."""
        before = self.snapshots.last_number() + 1
        return self._counters(before), self.latest_events(before)

    def _counters(self, before: int | None = None) -> DataFrame:
        return (
            self.snapshots.read(before)
            .filter(F.isnull("place"))
            .select("counter", "name", "events")
        )


@dataclass
class ServiceLiveness(StreamJob):
    """Tracks when each service was last seen and whether it has become inactive.

    Inactivity is measured against the latest message across all services, so every service is
    re-evaluated in each batch.
    """

    silent_seconds: int = 10 * MINUTE

    @cached_property
    def board(self) -> SnapshotTable:
        """Per-batch snapshots of each service's liveness status."""
        schema = "service string, last_seen timestamp, last_level string, last_error timestamp, silent boolean"
        return SnapshotTable(self.spark, f"{self.folder}/board", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_seen_micros = F.unix_micros("last_seen")
            latest_micros = batch_df.agg(F.max(last_seen_micros)).first()[0]
            is_inactive = (
                last_seen_micros
                < latest_micros - self.silent_seconds * MICROS_PER_SECOND
            )
            self.board.replace(
                filter_named_services(batch_df).withColumn("silent", is_inactive),
                batch_id,
            )

        latest_message = F.max(F.struct(*MESSAGE_ORDER, "level"))
        service_activity = (
            decode(stream)
            .groupBy("service")
            .agg(
                latest_message.broker_time.alias("last_seen"),
                latest_message.level.alias("last_level"),
                F.max(F.when(is_error(), F.col("broker_time"))).alias("last_error"),
            )
        )
        return write_changes(service_activity, process_batch, mode="complete")

    def read(self) -> DataFrame:
        return self.board.read()


@dataclass
class CatalogCheck(StreamJob):
    """Validates events against the scenario ``catalog`` and counts them by service and verdict."""

    catalog: DataFrame = field(kw_only=True)

    @cached_property
    def verdicts(self) -> SnapshotTable:
        """Per-batch snapshots of the event counts by service and verdict."""
        schema = "service string, verdict string, events bigint"
        return SnapshotTable(self.spark, f"{self.folder}/verdicts", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        classified = with_verdict(decode(stream), self.catalog)
        counts = classified.groupBy("service", "verdict").agg(
            F.count("*").alias("events")
        )
        return write_changes(counts, self.verdicts.replace, mode="complete")

    def read(self) -> DataFrame:
        return self.verdicts.read()


def _update_feed(feed: DataFrame, messages: DataFrame, size: int) -> DataFrame:
    """Merge new messages into the feed, shuffling and decoding only a small subset of them.

    Messages are hashed into buckets by ID. The latest messages of ``size`` different buckets are
    distinct, so any message older than all of them cannot be in the feed and is filtered out early.
    """
    bucket = F.pmod(F.xxhash64(*MESSAGE_ID), size * _BUCKETS_PER_FEED_ENTRY)
    latest_per_bucket = messages.groupBy(bucket).agg(
        F.unix_micros(F.max("broker_time")).alias("arrival")
    )
    top_buckets = latest_per_bucket.orderBy(F.desc("arrival")).take(size)
    if len(top_buckets) == size:
        messages = messages.filter(
            F.col("broker_time") >= F.timestamp_micros(F.lit(top_buckets[-1].arrival))
        )
    new_entries = decode(recent(messages.distinct(), MESSAGE_ORDER, size))
    entries = feed.select(*_FEED_ENTRY).unionByName(new_entries.select(*_FEED_ENTRY))
    return recent(entries.distinct(), MESSAGE_ORDER, size)
