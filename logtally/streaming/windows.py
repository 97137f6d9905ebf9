"""Per-service event-time window aggregations for Structured Streaming."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import floor_div
from logtally.functions.utc import add_seconds
from logtally.operators.counts import traffic_aggs
from logtally.operators.events import decode, decode_levels, timed
from logtally.schema import ERROR, LATENESS_SECONDS, WINDOW_SECONDS


def all_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that have an event time."""
    return timed(decode(messages))


def error_events(messages: DataFrame) -> DataFrame:
    """Return the error-level subset of ``all_events``. Only these events advance a downstream watermark."""
    return timed(decode_levels(messages, ERROR))


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for late and future-dated events.

    A window stays open until an event ``late_seconds`` past its end has been seen, so a single producer
    whose clock is years ahead would close every window. ``early_seconds`` guards against this clock skew
    by dropping events whose event time exceeds their broker arrival time by more than that threshold.
    """

    late_seconds: int = LATENESS_SECONDS
    early_seconds: int | None = None

    def is_early(self) -> Column:
        """Return a predicate for events dated more than ``early_seconds`` after their broker time."""
        if self.early_seconds is None:
            return F.lit(False)
        return F.col("event_time") > add_seconds("broker_time", self.early_seconds)

    def admit(self, events: DataFrame) -> DataFrame:
        """Filter out events dated too far in the future."""
        return events.filter(~self.is_early())

    def watermark(self, events: DataFrame) -> DataFrame:
        """Filter events with ``admit`` and add a watermarked event-time column, ``clock``.

        Spark's initial watermark is the epoch, so it would drop pre-1970 events as late even in the
        first micro-batch. ``clock`` clamps their timestamps to just after the epoch.
        """
        clamped_time = F.greatest("event_time", F.timestamp_micros(F.lit(1)))
        clamped_df = self.admit(events).withColumn("clock", clamped_time)
        return clamped_df.withWatermark("clock", f"{self.late_seconds} seconds")


def assign_windows(
    events: DataFrame, seconds: int = WINDOW_SECONDS, slide_seconds: int | None = None
) -> DataFrame:
    """Replace ``clock`` with a ``window`` column. Downstream, an event is late only if its window has closed."""
    slide = slide_seconds or seconds
    if seconds % slide:
        raise ValueError("a window must be a whole number of slides long")
    return events.withColumn(
        "window", F.window("clock", f"{seconds} seconds", f"{slide} seconds")
    ).drop("clock")


def aggregate_windows(
    events: DataFrame,
    agg_exprs: Sequence[Column],
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate watermarked events by ``window_start``, ``window_end`` and service.

    Partial aggregation runs before the shuffle, so even a hot service key needs only one state row per
    window. A window's state is evicted once the watermark passes its end. The input may already have
    windows of the same duration from ``assign_windows``.
    """
    windowed_df = (
        events
        if "window" in events.columns
        else assign_windows(events, seconds, slide_seconds)
    )
    # The offset is zero for events since 1970. Earlier events were clamped, so shift their windows
    # back by whole window durations until they contain the original event time.
    offset_seconds = (
        floor_div(
            F.unix_seconds("event_time") - F.unix_seconds("window.start"), seconds
        )
        * seconds
    )
    window_start = add_seconds("window.start", offset_seconds).alias("window_start")
    aggregated_df = windowed_df.groupBy("window", window_start, "service").agg(
        *agg_exprs
    )
    return aggregated_df.drop("window").withColumn(
        "window_end", add_seconds("window_start", seconds)
    )


def count_windows(
    events: DataFrame, count_col: str, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute a running count of watermarked events per window and service, named ``count_col``."""
    return aggregate_windows(events, [F.count("*").alias(count_col)], seconds)


def count_requests_and_errors(
    events: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the running ``request_count`` and ``error_count`` of watermarked events per window and service."""
    return aggregate_windows(
        events, traffic_aggs("request_count", "error_count"), seconds
    )
