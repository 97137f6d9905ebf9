"""Match logs with incident tickets, which may overlap each other or still be open.

Log rows are never joined directly to tickets. Each service's timeline is split at ticket boundaries
into segments that a ticket covers either fully or not at all. Logs are aggregated per segment, and
only those aggregates are joined to the tickets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import sum_if, to_decimal, zero_if_null
from logtally.functions.grading import is_error
from logtally.functions.text import mask_numbers
from logtally.functions.utc import DAY, MINUTE, bucket_index, floor_time
from logtally.operators.counts import error_counts, traffic_aggs
from logtally.operators.events import filter_named_services, timed
from logtally.operators.ordered import top_n_per_group
from logtally.operators.skew import lookup_join


def filter_valid_incidents(incidents: DataFrame) -> DataFrame:
    """Keep tickets with a non-null service that are still open or have a positive duration."""
    return filter_named_services(incidents).filter(_ends_after("started_at"))


def truncate_start_to_minute(incidents: DataFrame) -> DataFrame:
    """Truncate valid tickets' ``started_at`` to the minute, so they cover the start of every minute they overlap."""
    return filter_valid_incidents(incidents).withColumn(
        "started_at", floor_time("started_at", MINUTE)
    )


def compute_incident_impact(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the affected service's traffic, errors and maximum latency during each incident."""
    tickets = filter_valid_incidents(incidents)
    segments = (
        _with_segment(timed(filter_named_services(logs)), "event_time", tickets)
        .groupBy("service", "segment")
        .agg(
            *traffic_aggs(),
            F.min(F.when(is_error(), F.col("event_time"))).alias("first_error"),
            F.max("response_time_ms").alias("max_ms"),
        )
    )
    all_incident_ids = incidents.select("incident_id")
    return (
        _join_covering_tickets(segments, tickets)
        .unionByName(all_incident_ids, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(
            zero_if_null(F.sum("events")).alias("events"),
            zero_if_null(F.sum("errors")).alias("errors"),
            F.min("first_error").alias("first_error"),
            F.max("max_ms").alias("max_ms"),
        )
    )


def backtest_thresholds(
    logs: DataFrame, incidents: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count alerts, true positives, and detected and missed incidents for each errors-per-minute threshold."""
    if min(thresholds) < 0:
        raise ValueError("a threshold cannot be negative")
    tickets = truncate_start_to_minute(incidents)
    minute_counts = _with_segment(
        error_counts(filter_named_services(logs), MINUTE), "window_start", tickets
    )
    keys = ("service", "segment", "error_count")
    histogram = materialize(
        minute_counts.groupBy(*keys).agg(F.count("*").alias("minutes")), "segments"
    )
    covered = _join_covering_tickets(histogram, tickets)
    ticket_peaks = (
        covered.unionByName(tickets, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(zero_if_null(F.max("error_count")).alias("error_count"))
    )

    def to_weighted_counts(df: DataFrame, kind: str, weight: Column) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), "error_count", weight.alias("weight")
        )

    # The zero-weight placeholder row ensures every threshold has a result, even on empty input.
    weighted_counts = (
        to_weighted_counts(histogram, "minute", F.col("minutes"))
        .union(
            to_weighted_counts(
                covered.select(*keys, "minutes").distinct(), "covered", F.col("minutes")
            )
        )
        .union(to_weighted_counts(ticket_peaks, "ticket", F.lit(1)))
        .union(
            to_weighted_counts(
                logs.sparkSession.range(0, 1, 1, 1).toDF("error_count"),
                "minute",
                F.lit(0),
            )
        )
    )
    counts_by_threshold = weighted_counts.withColumn(
        "threshold", F.explode(F.lit(sorted(set(thresholds))))
    )
    kind = F.col("kind")
    exceeds_threshold = F.col("error_count") > F.col("threshold")
    return counts_by_threshold.groupBy("threshold").agg(
        sum_if((kind == "minute") & exceeds_threshold, "weight").alias("alerts"),
        sum_if((kind == "covered") & exceeds_threshold, "weight").alias("true_alerts"),
        sum_if((kind == "ticket") & exceeds_threshold, "weight").alias("caught"),
        sum_if((kind == "ticket") & ~exceeds_threshold, "weight").alias("missed"),
    )


def find_unticketed_episodes(episodes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return episodes that overlap no ticket for their service. Adjacent intervals do not count as overlapping."""
    intervals = (
        filter_valid_incidents(incidents)
        .groupBy("service")
        .agg(F.collect_set(F.struct("started_at", "ended_at")).alias("spans"))
    )

    def overlaps(interval: Column) -> Column:
        return (interval.started_at < F.col("ended_at")) & (
            interval.ended_at.isNull() | (interval.ended_at > F.col("started_at"))
        )

    return (
        lookup_join(episodes, intervals, ["service"])
        .filter(F.isnull("spans") | ~F.exists("spans", overlaps))
        .drop("spans")
    )


def rank_likely_causes(
    logs: DataFrame, incidents: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most overrepresented message patterns during each incident, across all services.

    A pattern's ``expected`` count is its share of all logs times the log volume during the incident. The
    excess is compared using exact integer arithmetic, with ties broken by service and pattern.
    """
    tickets = incidents.filter(_ends_after("started_at")).drop("service")
    events = timed(logs.filter(F.col("message").isNotNull())).withColumn(
        "pattern", mask_numbers("message")
    )
    pattern_counts = (
        _with_segment(events, "event_time", tickets, keys=())
        .groupBy("segment", "service", "pattern")
        .count()
    )
    # Each pattern has one row per segment, so the window size is bounded by the number of tickets and days.
    pattern_total = F.sum("count").over(Window.partitionBy("service", "pattern"))
    pattern_counts = materialize(
        pattern_counts.withColumn("usual", pattern_total), "cells"
    )
    segments = pattern_counts.groupBy(
        "segment", bucket_index("segment", DAY).alias("day")
    ).agg(F.sum("count").alias("rows"))
    total, first_day, last_day = (
        n or 0 for n in segments.agg(F.sum("rows"), F.min("day"), F.max("day")).first()
    )

    start_day = F.greatest(bucket_index("started_at", DAY), F.lit(first_day))
    end_day = F.least(bucket_index("ended_at", DAY), F.lit(last_day))
    ticket_days = tickets.filter(start_day <= end_day).withColumn(
        "day", F.explode(F.sequence(start_day, end_day))
    )
    incident_total = (
        F.sum("rows").over(Window.partitionBy("incident_id")).alias("in_span")
    )
    incident_segments = (
        segments.join(ticket_days, "day")
        .filter(_is_during_incident("segment"))
        .select("segment", "incident_id", incident_total)
    )
    incident_patterns = (
        lookup_join(
            pattern_counts,
            materialize(incident_segments, "spans"),
            ["segment"],
            "inner",
        )
        .groupBy("incident_id", "service", "pattern", "usual", "in_span")
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "excess",
            to_decimal("events") * to_decimal(F.lit(total))
            - to_decimal("usual") * to_decimal("in_span"),
        )
    )
    order = [F.desc("excess"), F.asc_nulls_last("service"), "pattern"]
    expected = (F.col("usual") * (F.col("in_span") / max(total, 1))).alias("expected")
    top_patterns = top_n_per_group(
        incident_patterns.filter(F.col("excess") > 0), ["incident_id"], order, top_n
    )
    return top_patterns.select(
        "incident_id", "place", "service", "pattern", "events", expected
    )


def _with_segment(
    df: DataFrame, time_col: str, tickets: DataFrame, keys: Sequence[str] = ("service",)
) -> DataFrame:
    """Add ``segment``: the latest same-day ticket boundary at or before ``time_col`` for matching keys, else midnight."""
    boundaries = tickets.select(
        *keys, F.explode(F.array("started_at", "ended_at")).alias("cut")
    )
    daily_boundaries = (
        boundaries.filter(F.col("cut").isNotNull())
        .groupBy(*keys, floor_time("cut", DAY).alias("midnight"))
        .agg(F.collect_set("cut").alias("cuts"))
    )
    joined = lookup_join(
        df.withColumn("midnight", floor_time(time_col, DAY)),
        daily_boundaries,
        [*keys, "midnight"],
    )
    latest_boundary = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col(time_col))
    )
    return joined.withColumn("segment", F.coalesce(latest_boundary, "midnight")).drop(
        "cuts", "midnight"
    )


def _join_covering_tickets(segments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each segment to every ticket of the same service that covers it."""
    return lookup_join(segments, tickets, ["service"], "inner").filter(
        _is_during_incident("segment")
    )


def _is_during_incident(time_col: str) -> Column:
    return (F.col(time_col) >= F.col("started_at")) & _ends_after(time_col)


def _ends_after(time_col: str) -> Column:
    return F.isnull("ended_at") | (F.col("ended_at") > F.col(time_col))
