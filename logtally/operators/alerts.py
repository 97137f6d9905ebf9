"""Time-series alerts: error episodes, bursts and cumulative drift.

All operate on one row per service and time bucket, so the number of rows per service is bounded
by the time range regardless of log volume.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.grading import (
    WARNING_ERROR_THRESHOLD,
    is_error,
    classify_severity,
)
from logtally.functions.utc import MINUTE, add_seconds
from logtally.operators.counts import group_by_bucket, error_counts
from logtally.operators.events import timed
from logtally.operators.ordered import sessionize


def find_error_episodes(
    logs: DataFrame, threshold: int = WARNING_ERROR_THRESHOLD
) -> DataFrame:
    """Find each maximal run of consecutive minutes in which a service's error count exceeds ``threshold``."""
    minutes = error_counts(logs, MINUTE).filter(F.col("error_count") > threshold)
    service_window = Window.partitionBy("service").orderBy("window_start")
    is_consecutive = F.lag("window_end").over(service_window) == F.col("window_start")
    return (
        sessionize(minutes, service_window, is_consecutive)
        .groupBy("service", "stretch")
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            F.sum("error_count").alias("errors"),
            F.max("error_count").alias("peak"),
        )
        .withColumn("status", classify_severity("peak", warning=threshold))
        .drop("stretch")
    )


def merge_bursts(intervals: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each service's error intervals that are at most ``max_gap_seconds`` apart.

    Each interval has ``first_error``, ``last_error`` and ``errors``; intervals may overlap.
    """
    service_window = Window.partitionBy("service").orderBy("first_error")
    max_previous_end = F.max("last_error").over(
        service_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = F.col("first_error") <= add_seconds(
        max_previous_end, max_gap_seconds
    )
    return (
        sessionize(intervals, service_window, is_same_burst)
        .groupBy("service", "stretch")
        .agg(
            F.min("first_error").alias("first_error"),
            F.max("last_error").alias("last_error"),
            F.sum("errors").alias("errors"),
        )
        .withColumn("status", classify_severity("errors"))
        .drop("stretch")
    )


def detect_cusum_alarms(
    logs: DataFrame, events_per_error: int = 5, threshold: int = 150
) -> DataFrame:
    """Detect alarms using a cumulative sum (CUSUM) of errors above a rate of one in ``events_per_error``.

    The sum is floored at zero. When it exceeds ``threshold``, an alarm is emitted for that minute and
    the sum resets. The reset makes each step depend on the previous one, which window functions
    cannot express, so tasks scan the sorted minutes batch by batch in constant memory.
    """
    excess = F.count_if(is_error()) * events_per_error - F.count("*")
    minutes = group_by_bucket(timed(logs), MINUTE, "minute_start").agg(
        excess.alias("excess")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_service, cusum, alarm_count = None, 0, 0
        for batch in batches:
            alarm_indices = []
            alarm_numbers = []
            cusum_values = []
            rows = zip(
                batch["service"].to_pylist(), batch["excess"].to_numpy().tolist()
            )
            for row_index, (service, delta) in enumerate(rows):
                if service != previous_service:
                    previous_service = service
                    cusum = 0
                    alarm_count = 0
                cusum = max(cusum + delta, 0)
                if cusum > threshold:
                    alarm_count += 1
                    alarm_indices.append(row_index)
                    alarm_numbers.append(alarm_count)
                    cusum_values.append(cusum)
                    cusum = 0
            alarms = batch.select(["service", "minute_start"]).take(
                pa.array(alarm_indices, pa.int64())
            )
            numbered_alarms = alarms.append_column(
                "alarm_no", pa.array(alarm_numbers, pa.int32())
            )
            yield numbered_alarms.append_column(
                "balance", pa.array(cusum_values, pa.int64())
            )

    sorted_minutes = minutes.repartition("service").sortWithinPartitions(
        "service", "minute_start"
    )
    return sorted_minutes.mapInArrow(
        scan_partition,
        "service string, minute_start timestamp, alarm_no int, balance bigint",
    )
