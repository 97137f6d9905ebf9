"""Streaming jobs that archive all messages to the data lake, or late messages to a separate table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.functions.utc import add_seconds, floor_time
from logtally.schema import (
    LOG_FIELDS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    WINDOW_SECONDS,
)
from logtally.sources.lake import Archive
from logtally.sources.tables import HistoryTable, SnapshotTable
from logtally.streaming.carry import get_previous_watermark
from logtally.streaming.running import StreamJob, cached, write_batches
from logtally.streaming.windows import Tolerance, all_events


@dataclass
class LakeArchive(StreamJob):
    """Archives messages as JSON Lines partitioned by event date, with one partition for undated messages.

    Each batch is written once to a staging table, and its files are then moved into the lake. A restart
    therefore neither loses nor duplicates rows, and the lake remains a plain directory that a backfill
    can append to. Set ``file_format`` to a format such as Parquet for cheaper scans.
    """

    file_format: str = "json"

    @property
    def path(self) -> str:
        """The root directory of the lake."""
        return f"{self.folder}/lake"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        archive = Archive(self.spark, self.path, self.file_format).create()
        staging = SnapshotTable(
            self.spark, f"{self.folder}/staging", file_format=self.file_format
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            staging.write(Archive.records(batch_df), batch_id, ["event_date"])
            archive.take_in(staging.folders()[batch_id])
            staging.release(needed=[batch_id])

        return write_batches(stream, process_batch)

    def read(self) -> DataFrame:
        return (
            Archive(self.spark, self.path, self.file_format)
            .read()
            .select(*MESSAGE_ID, "event_date", *LOG_FIELDS)
        )


@dataclass
class LateRows(StreamJob):
    """Captures messages that arrive after their window has closed, which Spark drops silently.

    Spark's watermark is not accessible from within a query, so this job tracks an equivalent one in
    its own table.
    """

    window_seconds: int = WINDOW_SECONDS
    tolerance: Tolerance = Tolerance()

    @cached_property
    def table(self) -> HistoryTable:
        """Late messages, with their payload and the watermark in effect when they arrived."""
        schema = f"{MESSAGE_SCHEMA}, service string, level string, event_time timestamp, watermark timestamp"
        return HistoryTable(self.spark, f"{self.folder}/late", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        watermark_state = SnapshotTable(
            self.spark, f"{self.folder}/progress", "event_time timestamp"
        )
        window_end = add_seconds(
            floor_time("event_time", self.window_seconds), self.window_seconds
        )

        def advance_watermark(batch_df: DataFrame, batch_id: int) -> None:
            event_times = watermark_state.read(before=batch_id).union(
                batch_df.select("event_time")
            )
            watermark_state.replace(
                event_times.agg(F.max("event_time").alias("event_time")), batch_id
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            watermark = get_previous_watermark(
                watermark_state, batch_id, self.tolerance
            )
            if watermark is None:
                advance_watermark(batch_df, batch_id)
                return
            with cached(batch_df):
                late_rows = batch_df.filter(window_end <= watermark).withColumn(
                    "watermark", watermark
                )
                if not late_rows.isEmpty():
                    self.table.append(late_rows, batch_id)
                advance_watermark(batch_df, batch_id)

        events = all_events(stream).select(
            *MESSAGE_ORDER, "payload", "service", "level", "event_time"
        )
        return write_batches(self.tolerance.admit(events), process_batch)

    def read(self) -> DataFrame:
        return self.table.read()
