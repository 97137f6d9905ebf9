"""Streaming request counts with a per-batch audit report of counted and dropped rows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.functions.columns import sum_if
from logtally.functions.utc import add_seconds, floor_time
from logtally.operators.events import decode, with_event_time
from logtally.schema import LATENESS_SECONDS, WINDOW_KEY, WINDOW_SECONDS
from logtally.sources.tables import HistoryTable, SnapshotTable, UpsertTable
from logtally.streaming.carry import get_previous_watermark
from logtally.streaming.running import StreamJob, cached, write_batches
from logtally.streaming.windows import Tolerance

ROW_OUTCOMES = ("no_time", "early", "late", "counted")

_COUNT_COLUMNS = "window_start timestamp, service string, request_count bigint"


@dataclass
class AccountedCounts(StreamJob):
    """Maintains request counts per service and window, and reports row outcomes per batch and service.

    Each row is assigned the first matching outcome in ``ROW_OUTCOMES``: its event time is unparseable,
    too far ahead of its arrival time, or in a closed window; otherwise it is counted. Only counted rows
    advance the watermark, so a bad timestamp cannot cause other rows to be dropped. The input stream
    contains either topic messages or stored logs with a ``received_at`` column.
    """

    tolerance: Tolerance = Tolerance(early_seconds=LATENESS_SECONDS)
    window_seconds: int = WINDOW_SECONDS

    @cached_property
    def report(self) -> HistoryTable:
        """Total and per-outcome row counts for each batch (numbered from 1) and service."""
        count_columns = ", ".join(
            f"{name} bigint" for name in ("received", *ROW_OUTCOMES)
        )
        return HistoryTable(
            self.spark,
            f"{self.folder}/report",
            f"batch_no int, service string, {count_columns}",
        )

    @cached_property
    def counts(self) -> UpsertTable:
        """Request counts per window and service, excluding dropped rows."""
        return UpsertTable(
            self.spark,
            f"{self.folder}/counts",
            _COUNT_COLUMNS,
            WINDOW_KEY,
            "window_start",
        )

    @cached_property
    def open_windows(self) -> SnapshotTable:
        """Per-batch snapshots of open window counts, with the latest event time and a ``changed`` flag."""
        schema = f"{_COUNT_COLUMNS}, event_time timestamp, changed boolean"
        return SnapshotTable(self.spark, f"{self.folder}/open-windows", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self.counts.create()
        logs = (
            decode(stream)
            if "payload" in stream.columns
            else stream.withColumnRenamed("received_at", "broker_time")
        )
        return write_batches(
            with_event_time(logs).select("service", "event_time", "broker_time"),
            self._store,
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def _store(self, events: DataFrame, batch_id: int) -> None:
        watermark = get_previous_watermark(self.open_windows, batch_id, self.tolerance)
        is_closed = (
            F.lit(False)
            if watermark is None
            else add_seconds("window_start", self.window_seconds) <= watermark
        )
        windowed = events.withColumn(
            "window_start", floor_time("event_time", self.window_seconds)
        )
        outcome_counts = windowed.groupBy(
            *WINDOW_KEY, self._fate(is_closed).alias("fate")
        ).agg(
            F.count("*").alias("request_count"), F.max("event_time").alias("event_time")
        )
        with cached(outcome_counts):
            new_counts = (
                outcome_counts.filter(F.col("fate") == "counted")
                .drop("fate")
                .withColumn("changed", F.lit(True))
            )
            prev_counts = (
                self.open_windows.read(before=batch_id)
                .filter(~is_closed)
                .withColumn("changed", F.lit(False))
            )
            agg_funcs = {"request_count": F.sum, "event_time": F.max, "changed": F.max}
            grouped = prev_counts.unionByName(new_counts).groupBy(*WINDOW_KEY)
            self.open_windows.replace(
                grouped.agg(*(func(c).alias(c) for c, func in agg_funcs.items())),
                batch_id,
            )
            self.counts.upsert(
                self.open_windows.read(before=batch_id + 1).filter("changed"), batch_id
            )

            outcome_aggs = (
                sum_if(F.col("fate") == outcome, "request_count").alias(outcome)
                for outcome in ROW_OUTCOMES
            )
            service_counts = outcome_counts.groupBy("service").agg(
                F.sum("request_count").alias("received"), *outcome_aggs
            )
            self.report.append(
                service_counts.withColumn("batch_no", F.lit(batch_id + 1)), batch_id
            )

    def _fate(self, is_closed: Column) -> Column:
        conditions = (
            F.isnull("event_time"),
            self.tolerance.is_early(),
            is_closed,
            F.lit(True),
        )
        return F.coalesce(
            *(
                F.when(condition, outcome)
                for condition, outcome in zip(conditions, ROW_OUTCOMES)
            )
        )
