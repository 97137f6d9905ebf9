"""Correlate each service's warnings and errors that occur close together in time.

An interval join would pair every warning in a burst with every error. Instead, both are ordered on
a single timeline and matched with running aggregates. The timeline is range-partitioned into
equal-sized slices, so even a short spike from one service is spread across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.grading import is_error, is_warning
from logtally.functions.utc import MICROS_PER_SECOND, add_seconds
from logtally.operators.events import filter_named_services, timed
from logtally.operators.ordered import with_preceding_aggregates
from logtally.operators.skew import salted_join, salt_bitmask, with_salt
from logtally.schema import MESSAGE_ID


def match_preceding_warnings(logs: DataFrame, within_seconds: int = 300) -> DataFrame:
    """As-of join each error to its service's latest warning, at most ``within_seconds`` earlier.

    Ties between warnings are broken by the highest log ID. Events are aggregated to one row per
    service and timestamp, and the match for each timestamp is then joined back to its errors.
    """
    join_keys = ("service", "event_time")
    events = with_salt(timed(logs.filter(is_error() | is_warning())), "log_id")
    warning = F.struct(
        F.col("event_time").alias("warning_time"),
        F.col("log_id").alias("warning_log_id"),
        F.col("message").alias("warning_message"),
    )
    timeline = (
        filter_named_services(events)
        .withColumn("warning", F.when(is_warning(), warning))
        .groupBy(*join_keys)
        .agg(F.max("warning").alias("warning"), salt_bitmask(is_error()))
    )
    latest_warnings = (
        with_preceding_aggregates(
            timeline, ["service"], ["event_time"], maxima=["warning"]
        )
        .withColumn("latest", F.coalesce("warning", "warning_before"))
        .filter(
            F.col("event_time") <= add_seconds("latest.warning_time", within_seconds)
        )
        .select(*join_keys, "salts", "latest.*")
    )
    errors = events.filter(is_error()).select("log_id", *join_keys, "salt")
    return salted_join(errors, latest_warnings, join_keys, "left").select(
        "log_id", *join_keys, "warning_log_id", "warning_time", "warning_message"
    )


def escalations(messages: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Return warnings followed by errors from the same service at most ``within_seconds`` later.

    Expects deduplicated, decoded messages with an event time. The timeline is in reverse time order
    and has two entries per warning: the start and end of its lookahead interval. The error count is
    the difference between their running counts. Errors at the warning's own timestamp are excluded.
    """
    lookahead_micros = within_seconds * MICROS_PER_SECOND
    offsets = F.when(is_warning(), F.lit([0, lookahead_micros])).when(
        is_error(), F.lit([0])
    )
    negated_time = -(F.unix_micros("event_time") + F.col("offset"))
    entries = (
        filter_named_services(messages)
        .withColumn("offset", F.explode(offsets))
        .select(
            *MESSAGE_ID,
            "service",
            "event_time",
            negated_time.alias("countdown"),
            is_error().cast("int").alias("errors"),
            F.when(is_error(), negated_time).alias("error_countdown"),
        )
    )
    order = ["countdown", "errors", *MESSAGE_ID]
    timeline = with_preceding_aggregates(
        entries, ["service"], order, sums=["errors"], maxima=["error_countdown"]
    )
    return (
        timeline.filter(F.col("errors") == 0)
        .groupBy(*MESSAGE_ID, "service", F.col("event_time").alias("warning_time"))
        .agg(
            (F.max("errors_before") - F.min("errors_before")).alias("errors"),
            F.timestamp_micros(-F.max("error_countdown_before")).alias("first_error"),
        )
        .filter(F.col("errors") > 0)
    )
