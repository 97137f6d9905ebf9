"""All-time totals, error rates, the feed of recent events and log search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import sum_if, zero_if_null
from logtally.functions.grading import (
    error_rate,
    is_error,
    exceeds_rate_threshold,
    error_rate_columns,
)
from logtally.functions.text import contains_any, format_latency, time_of_day
from logtally.functions.utc import Instant, at
from logtally.operators.counts import traffic_aggs
from logtally.operators.events import timed, decode_utf8
from logtally.operators.ordered import top_n, with_preceding_aggregates
from logtally.operators.skew import fits_broadcast
from logtally.schema import LOG_FIELDS, LOG_ORDER, MESSAGE_ORDER

FEED_SIZE = 50
PREVIEW_SIZE = 5


def count_by_service_and_level(events: DataFrame) -> DataFrame:
    """Count events per service and level, the grain from which all other totals are rolled up."""
    return events.groupBy("service", "level").agg(F.count("*").alias("events"))


def totals(events: DataFrame) -> DataFrame:
    """Count events in ``total``, per ``service``, per ``level`` and per service and level (``both``).

    ``counter`` identifies the grouping set, which distinguishes a null service from "all services".
    The total row is returned even for empty input.
    """
    null_string = F.lit(None).cast("string")
    service, level = F.col("service"), F.col("level")
    grouping_sets = [
        F.struct(
            F.lit(name).alias("counter"),
            service_key.alias("service"),
            level_key.alias("level"),
        )
        for name, service_key, level_key in (
            ("total", null_string, null_string),
            ("service", service, null_string),
            ("level", null_string, level),
            ("both", service, level),
        )
    ]
    exploded = count_by_service_and_level(events).select(
        F.inline(F.array(*grouping_sets)), "events"
    )
    default_total = events.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(grouping_sets[0]))
    )
    combined = exploded.unionByName(default_total.withColumn("events", F.lit(0)))
    return combined.groupBy("counter", "service", "level").agg(
        F.sum("events").alias("events")
    )


def build_counters(events: DataFrame) -> DataFrame:
    """Return the total, per-service and per-level counts as ``counter``, ``name``, ``events``."""
    counters = totals(events).filter(F.col("counter") != "both")
    return counters.select(
        "counter", F.coalesce("service", "level").alias("name"), "events"
    )


def with_overall_error_rate(counters: DataFrame) -> DataFrame:
    """Add ``error_rate`` and ``alarm`` to the total counter. Both are null for other counters."""
    is_total = F.col("counter") == "total"
    by_level = counters.withColumn(
        "level", F.when(F.col("counter") == "level", F.col("name"))
    )
    sums = by_level.agg(
        sum_if(is_total, "events").alias("events"),
        sum_if(is_error(), "events").alias("errors"),
    )
    rate = zero_if_null(error_rate("errors", "events"))
    total = sums.select(
        F.lit("total").alias("counter"),
        F.lit(None).cast("string").alias("name"),
        "events",
        rate.alias("error_rate"),
        exceeds_rate_threshold(rate).alias("alarm"),
    )
    return total.unionByName(counters.filter(~is_total), allowMissingColumns=True)


def to_stats_record(counters: DataFrame, feed: DataFrame) -> DataFrame:
    """Combine counters and a ``recent`` feed into one record with the total and three arrays.

    The record is built in a single task, so counters over the broadcast limit raise ``ValueError``.
    """
    if not fits_broadcast(counters):
        raise ValueError(
            "there are too many counters for one record; read them as rows"
        )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    counter = F.col("counter")
    return counters.unionByName(feed, allowMissingColumns=True).agg(
        sum_if(counter == "total", "events").alias("total"),
        collect_sorted(counter == "service", "name", "events").alias("by_service"),
        collect_sorted(counter == "level", "name", "events").alias("by_level"),
        collect_sorted(counter.isNull(), "place", *LOG_FIELDS).alias("recent_logs"),
    )


def to_section_rows(counters: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``to_stats_record`` data as rows with a ``section`` and rank (``place``). Null names sort last."""
    section = F.col("section")
    counters = counters.withColumnRenamed("counter", "section")
    total = counters.agg(
        F.lit("total").alias("section"),
        F.lit(1).alias("place"),
        sum_if(section == "total", "events"),
    )
    subtotals = counters.filter(section != "total").withColumns(
        {"unnamed": F.isnull("name"), "rows": F.lit(1)}
    )
    ranked = with_preceding_aggregates(
        subtotals, ["section"], ["unnamed", "name"], sums=["rows"]
    ).select(
        "section",
        (F.col("rows_before") + 1).cast("int").alias("place"),
        "events",
        *(
            F.when(section == field, F.col("name")).alias(field)
            for field in ("service", "level")
        ),
    )
    recent_logs = feed.select(F.lit("recent").alias("section"), "place", *LOG_FIELDS)
    rows = total.toDF("section", "place", "events").unionByName(
        recent_logs, allowMissingColumns=True
    )
    return rows.unionByName(ranked, allowMissingColumns=True)


def compute_error_rates(events: DataFrame, *keys: str) -> DataFrame:
    """Compute the event count, error count, error rate and alarm flag, per ``keys`` or overall."""
    return (
        events.groupBy(*keys)
        .agg(*traffic_aggs())
        .select("*", *error_rate_columns("errors", "events"))
    )


def recent(
    events: DataFrame, arrival_order: Sequence[str] = LOG_ORDER, size: int = FEED_SIZE
) -> DataFrame:
    """Return the latest events by arrival, newest first. ``arrival_order`` must uniquely identify an event."""
    return top_n(events, [F.desc(column) for column in arrival_order], size)


def preview_messages(messages: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    """Return a topic's latest messages with the payload decoded as text (null if not valid UTF-8)."""
    return recent(messages, MESSAGE_ORDER, size).withColumn(
        "payload", decode_utf8("payload")
    )


def format_feed_events(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Format events for display in the feed, with ``keep_cols`` as the leading columns."""
    return events.select(
        *keep_cols,
        time_of_day("timestamp").alias("time_of_day"),
        "level",
        "service",
        "message",
        format_latency("response_time_ms").alias("latency"),
        "status_code",
    )


def search(
    logs: DataFrame,
    start: Instant,
    end: Instant,
    level: str | None = None,
    phrases: Sequence[str] | None = None,
) -> DataFrame:
    """Return events from ``start`` through ``end``, optionally matching ``level`` and any of ``phrases``."""
    if level is not None:
        logs = logs.filter(F.col("level") == level)
    if phrases is not None:
        logs = logs.filter(contains_any("message", phrases))
    return timed(logs).filter(F.col("event_time").between(at(start), at(end)))
