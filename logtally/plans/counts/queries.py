"""Counts, totals and search over the stored logs."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import counts, stats
from logtally.operators.events import decode, with_event_time
from logtally.schema import ERROR, LOG_FIELDS, MESSAGE_ID
from logtally.sources.datasets import read_table


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed event with an event time. Malformed input yields nulls, not errors."""
    events = with_event_time(decode(read_table(spark, data_dir, "topic_messages")))
    return events.select(*MESSAGE_ID, *LOG_FIELDS, "event_time")


def latest_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's five latest raw messages, to verify that events are arriving."""
    return stats.preview_messages(read_table(spark, data_dir, "topic_messages"))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per service and 10-second window."""
    return counts.to_documents(
        counts.error_counts(read_table(spark, data_dir, "service_logs"))
    )


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per service and 10-second window."""
    return counts.to_documents(
        counts.request_counts(read_table(spark, data_dir, "service_logs"))
    )


def service_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time event counts overall, per service, per level and per (service, level) pair."""
    return stats.totals(read_table(spark, data_dir, "service_logs"))


def service_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's all-time error rate, with an alarm flag for rates above 20 percent."""
    return stats.compute_error_rates(
        read_table(spark, data_dir, "service_logs"), "service"
    )


def overall_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall event count, error count, error rate (0 for empty input) and alarm flag."""
    return stats.compute_error_rates(
        read_table(spark, data_dir, "service_logs")
    ).fillna({"error_rate": 0.0})


def recent_log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently received events, formatted for the feed."""
    return stats.format_feed_events(
        stats.recent(read_table(spark, data_dir, "service_logs")), "place", "log_id"
    )


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw errors in a fixed time range that mention "deadline" or "no peer", for chart drill-down."""
    logs = read_table(spark, data_dir, "service_logs")
    matches = stats.search(
        logs, "2024-02-22", "2024-03-02", ERROR, ["deadline", "no peer"]
    )
    return matches.select(
        "log_id", "event_time", "service", "message", "response_time_ms", "status_code"
    )
