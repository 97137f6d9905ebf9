"""Counts per service and event-time window over stored logs."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from logtally.functions.grading import is_error
from logtally.functions.utc import add_seconds, floor_time, iso_millis, utc_date
from logtally.operators.events import timed
from logtally.schema import WINDOW_SECONDS


def traffic_aggs(
    events_col: str = "events", errors_col: str = "errors"
) -> list[Column]:
    """Return aggregate expressions for the row count and error count, with the given aliases."""
    return [F.count("*").alias(events_col), F.count_if(is_error()).alias(errors_col)]


def group_by_bucket(
    events: DataFrame, bucket_seconds: int, bucket_col: str
) -> GroupedData:
    """Group timestamped events by service and epoch-aligned bucket start, aliased as ``bucket_col``."""
    return events.groupBy(
        floor_time("event_time", bucket_seconds).alias(bucket_col), "service"
    )


def group_by_date(events: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group events by UTC ``event_date``, service and any extra keys."""
    return events.groupBy(
        utc_date("event_time").alias("event_date"), "service", *extra_keys
    )


def error_counts(logs: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count errors per service and window. Windows without errors are omitted."""
    return _count_by_window(logs.filter(is_error()), window_seconds, "error_count")


def request_counts(logs: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count events of any level per service and window."""
    return _count_by_window(logs, window_seconds, "request_count")


def count_requests_and_errors(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count requests and errors per service and window in a single pass over timestamped events."""
    windows = group_by_bucket(events, window_seconds, "window_start")
    return windows.agg(*traffic_aggs("request_count", "error_count"))


def to_documents(counts: DataFrame) -> DataFrame:
    """Convert counts to search index documents, formatting window bounds as ISO 8601 strings."""
    return counts.withColumns(
        {bound: iso_millis(bound) for bound in ("window_start", "window_end")}
    )


def _count_by_window(logs: DataFrame, window_seconds: int, count_col: str) -> DataFrame:
    counts = group_by_bucket(timed(logs), window_seconds, "window_start").agg(
        F.count("*").alias(count_col)
    )
    window_end = add_seconds("window_start", window_seconds).alias("window_end")
    return counts.select("window_start", window_end, "service", count_col)
