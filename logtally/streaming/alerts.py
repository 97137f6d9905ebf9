"""Streaming jobs that raise alerts."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.folders import materialize
from logtally.functions.columns import to_decimal
from logtally.functions.grading import (
    CRITICAL_ERROR_THRESHOLD,
    WARNING_ERROR_THRESHOLD,
    classify_severity,
)
from logtally.functions.utc import MINUTE, add_seconds, floor_time
from logtally.models import anomalies
from logtally.operators.alerts import merge_bursts
from logtally.operators.counts import group_by_bucket, traffic_aggs
from logtally.operators.events import decode_levels, filter_named_services, timed
from logtally.operators.precursors import escalations
from logtally.operators.skew import lookup_join
from logtally.schema import ERROR, MESSAGE_ID, MESSAGE_ORDER, WARN
from logtally.sources.tables import HistoryTable, SnapshotTable, UpsertTable
from logtally.streaming.carry import OpenEventsJob, get_previous_watermark
from logtally.streaming.running import StreamJob, write_batches
from logtally.streaming.series import WindowJob
from logtally.streaming.windows import (
    Tolerance,
    aggregate_windows,
    all_events,
    count_windows,
    error_events,
)

_BURST_COLUMNS = "service string, first_error timestamp, last_error timestamp, errors bigint, status string"


@dataclass
class ThresholdAlerts(WindowJob):
    """Raises an alert as soon as a window's error count exceeds the threshold, and updates it as the count grows."""

    warning: int = WARNING_ERROR_THRESHOLD
    critical: int = CRITICAL_ERROR_THRESHOLD
    value_columns = "errors bigint, status string"

    def windows(self, messages: DataFrame) -> DataFrame:
        counts = count_windows(
            self.tolerance.watermark(error_events(messages)), "errors"
        )
        alerts = counts.filter(F.col("errors") > self.warning)
        return alerts.withColumn(
            "status", classify_severity("errors", self.warning, self.critical)
        )


@dataclass
class ErrorBursts(StreamJob):
    """Sessionizes each service's errors into bursts separated by gaps longer than ``quiet_seconds``.

    Errors in a tumbling window of that length always belong to the same burst, so each batch is
    pre-aggregated to the first and last error per window before it is merged with the open bursts.
    Unlike a session window, this spreads a hot service key across tasks and exposes bursts that are
    still in progress. Once no open window can extend a burst, the next batch moves it to the history
    table and it is never merged again.
    """

    tolerance: Tolerance = Tolerance()
    quiet_seconds: int = 30

    @cached_property
    def open_bursts(self) -> SnapshotTable:
        """Per-batch snapshots of the bursts that were still open to updates."""
        return SnapshotTable(self.spark, f"{self.folder}/open", _BURST_COLUMNS)

    @cached_property
    def closed_bursts(self) -> HistoryTable:
        """Finalized bursts, with the ID of the batch that closed them."""
        return HistoryTable(
            self.spark, f"{self.folder}/closed", f"{_BURST_COLUMNS}, batch_id bigint"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return write_batches(
            self.tolerance.admit(error_events(stream)).select("service", "event_time"),
            self._store,
        )

    def read(self) -> DataFrame:
        last_batch_id = self.open_bursts.last_number()
        closed = (
            self.closed_bursts.read()
            .filter(F.col("batch_id") <= last_batch_id)
            .drop("batch_id")
        )
        return closed.unionByName(self.open_bursts.read(before=last_batch_id + 1))

    def _store(self, errors: DataFrame, batch_id: int) -> None:
        bursts = self.open_bursts.read(before=batch_id)
        watermark = get_previous_watermark(
            self.open_bursts, batch_id, self.tolerance, "last_error"
        )
        if watermark is not None:
            first_open_window = floor_time(watermark, self.quiet_seconds)
            is_closed = (
                add_seconds("last_error", self.quiet_seconds) < first_open_window
            )
            if not (closed := bursts.filter(is_closed)).isEmpty():
                self.closed_bursts.append(
                    closed.withColumn("batch_id", F.lit(batch_id)), batch_id
                )
            bursts = bursts.filter(~is_closed)
            errors = errors.filter(F.col("event_time") >= first_open_window)
        partial_bursts = group_by_bucket(
            errors, self.quiet_seconds, "window_start"
        ).agg(
            F.min("event_time").alias("first_error"),
            F.max("event_time").alias("last_error"),
            F.count("*").alias("errors"),
        )
        combined = bursts.drop("status").unionByName(
            partial_bursts.drop("window_start")
        )
        self.open_bursts.replace(merge_bursts(combined, self.quiet_seconds), batch_id)


@dataclass
class BaselineDeviations(WindowJob):
    """Flags minutes in which a service's error rate exceeds ``factor`` times its baseline rate.

    The baseline is aggregated from ``history`` once, at startup. A minute's error rate can drop as more
    events arrive, so every minute with enough errors is stored with its current ``deviates`` flag.
    """

    history: DataFrame = field(kw_only=True)
    factor: int = 2
    least_errors: int = WARNING_ERROR_THRESHOLD
    value_columns = (
        "events bigint, errors bigint, baseline_share double, deviates boolean"
    )

    def windows(self, messages: DataFrame) -> DataFrame:
        baselines = (
            filter_named_services(self.history)
            .groupBy("service")
            .agg(*traffic_aggs("usual_events", "usual_errors"))
        )
        events = lookup_join(
            filter_named_services(all_events(messages)),
            materialize(baselines, "baselines"),
            ["service"],
        )
        baseline_aggs = [
            F.max(column).alias(column) for column in ("usual_events", "usual_errors")
        ]
        minute_counts = aggregate_windows(
            self.tolerance.watermark(events), traffic_aggs() + baseline_aggs, MINUTE
        )
        exceeds_threshold = (
            to_decimal("errors") * to_decimal("usual_events")
            > to_decimal("usual_errors") * to_decimal("events") * self.factor
        )
        return minute_counts.filter(F.col("errors") > self.least_errors).withColumns(
            {
                "baseline_share": F.col("usual_errors") / F.col("usual_events"),
                "deviates": F.isnull("usual_events") | exceeds_threshold,
            }
        )

    def read(self) -> DataFrame:
        deviations = self.table.read().filter("deviates").drop("deviates")
        return deviations.withColumnRenamed("window_start", "minute_start")


@dataclass
class WarningEscalations(OpenEventsJob):
    """Reports a warning as soon as an error from the same service follows it within ``within_seconds``."""

    within_seconds: int = 10
    event_columns = "service string, level string, event_time timestamp"

    @cached_property
    def table(self) -> UpsertTable:
        schema = (
            "partition_id bigint, msg_offset bigint, service string, warning_time timestamp, "
            "errors bigint, first_error timestamp"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/escalations", schema, MESSAGE_ID, "warning_time"
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return timed(filter_named_services(decode_levels(messages, WARN, ERROR)))

    def closes(self) -> Column:
        return add_seconds("event_time", self.within_seconds)

    def results(self, events: DataFrame) -> DataFrame:
        return escalations(events, self.within_seconds)


@dataclass
class AnomalyScores(OpenEventsJob):
    """Scores each service per minute against its learned baseline (``habits``), rescoring as events arrive."""

    habits: anomalies.ServiceBaseline = field(kw_only=True)
    event_columns = anomalies.FEATURE_SCHEMA

    @cached_property
    def table(self) -> UpsertTable:
        keys = ("service", "minute_start")
        return UpsertTable(
            self.spark,
            f"{self.folder}/scores",
            anomalies.SCORE_SCHEMA,
            keys,
            "minute_start",
        )

    def events(self, messages: DataFrame) -> DataFrame:
        return anomalies.extract_features(all_events(messages), MESSAGE_ORDER)

    def closes(self) -> Column:
        return add_seconds(floor_time("event_time", MINUTE), MINUTE)

    def results(self, events: DataFrame) -> DataFrame:
        return anomalies.score_minutes(events, MESSAGE_ORDER, self.habits)
