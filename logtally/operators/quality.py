"""Data quality checks for invalid messages, missing offsets, schema drift and late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import once, sum_if
from logtally.functions.grading import (
    has_valid_latency,
    has_valid_level,
    has_valid_status,
)
from logtally.functions.text import is_null_or_empty
from logtally.functions.utc import add_seconds, floor_time
from logtally.operators.events import (
    STRICT_JSON_OPTIONS,
    is_clock_skewed,
    decode,
    timed,
    decode_utf8,
    with_event_time,
)
from logtally.operators.ordered import find_sequence_gaps, with_preceding_aggregates
from logtally.schema import LOG_FIELDS, TRIGGER_SECONDS, WINDOW_SECONDS

# Matches a JSON string through its closing quote, or to the end of the input if it is truncated.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``reason``: the first failed validation check, or null if valid."""
    reason = (
        F.when(F.isnull("payload") | (F.octet_length("payload") == 0), "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.isnull("event_time"), "bad_time")
        .when(is_null_or_empty("service"), "no_service")
        .when(~has_valid_level(), "bad_level")
        .when(~has_valid_latency(), "bad_latency")
        .when(~has_valid_status(), "bad_status")
    )
    return (
        with_event_time(decode(messages)).withColumn("reason", reason).drop("is_object")
    )


def profile_fields(logs: DataFrame) -> DataFrame:
    """Count each service's duplicate events and its events with each type of data quality issue."""
    distinct_events = (
        with_event_time(logs)
        .groupBy(*LOG_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.isnull("event_time")).alias("bad_times"),
            F.count_if(is_clock_skewed()).alias("far_times"),
        )
    )
    return distinct_events.groupBy("service").agg(
        F.sum("copies").alias("events"),
        F.sum("bad_times").alias("bad_times"),
        F.sum("far_times").alias("far_times"),
        sum_if(~has_valid_level(), "copies").alias("bad_levels"),
        sum_if(is_null_or_empty("message"), "copies").alias("empty_messages"),
        sum_if(~has_valid_latency(), "copies").alias("bad_latencies"),
        sum_if(~has_valid_status(), "copies").alias("bad_statuses"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between the messages of each topic partition."""
    gaps = find_sequence_gaps(messages, "partition_id", "msg_offset", "broker_time")
    lower, higher = F.col("lower"), F.col("higher")
    return gaps.select(
        "partition_id",
        (lower.msg_offset + 1).alias("first_missing"),
        (higher.msg_offset - 1).alias("last_missing"),
        (higher.msg_offset - 1 - lower.msg_offset).alias("missing"),
        lower.broker_time.alias("before_time"),
        higher.broker_time.alias("after_time"),
    )


def profile_json_types(messages: DataFrame) -> DataFrame:
    """Profile the payloads' top-level fields and JSON types, flagging fields declared in the schema.

    Parsed into a string map, the string ``"7"`` and the number ``7`` are indistinguishable. Every
    JSON string is therefore prefixed with ``s`` first, so a value's first character identifies its type.
    """
    tagged_json = F.regexp_replace(decode_utf8("payload"), _JSON_STRING, '"s$1')
    parsed = once(F.from_json(tagged_json, "map<string,string>", STRICT_JSON_OPTIONS))
    objects = messages.select("broker_time", parsed.alias("members"))
    fields = objects.select(
        "broker_time", F.inline(_deduplicate_entries(F.col("members")))
    )
    by_field_and_type = fields.groupBy(
        F.substr("key", F.lit(2)).alias("member"),
        _json_type(F.col("value")).alias("json_type"),
    )
    return by_field_and_type.agg(
        F.count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    ).withColumn("declared", F.col("member").isin(*LOG_FIELDS))


def estimate_watermark_drops(
    messages: DataFrame,
    delays: Sequence[int],
    window_seconds: int = WINDOW_SECONDS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Estimate how many events per service the monitor would drop for each watermark delay.

    An event is dropped if its window closed before its micro-batch, that is, if an earlier batch
    contained an event at or after the window's end plus the delay.
    """
    window_end = add_seconds(floor_time("event_time", window_seconds), window_seconds)
    batch = floor_time("broker_time", trigger_seconds)
    window_counts = materialize(
        timed(decode(messages))
        .groupBy(batch.alias("batch"), "service", window_end.alias("window_end"))
        .agg(F.count("*").alias("events"), F.max("event_time").alias("latest")),
        "batch-windows",
    )
    batches = window_counts.groupBy("batch").agg(F.max("latest").alias("latest"))
    progress = with_preceding_aggregates(
        batches, [], ["batch"], maxima=["latest"]
    ).drop("latest")
    by_delay = window_counts.join(progress, "batch").withColumn(
        "delay_seconds", F.explode(F.lit(list(delays)))
    )
    is_window_closed = add_seconds("window_end", F.col("delay_seconds")) <= F.col(
        "latest_before"
    )
    return by_delay.groupBy("delay_seconds", "service").agg(
        F.sum("events").alias("events"),
        sum_if(is_window_closed, "events").alias("lost"),
    )


def _deduplicate_entries(json_map: Column) -> Column:
    """Return a parsed JSON object's entries, keeping the last occurrence of each duplicate key."""
    keys = F.map_keys(json_map)
    entries = F.map_entries(json_map)
    size = F.size(json_map)
    deduplicated = F.filter(
        entries, lambda e, i: F.array_position(F.reverse(keys), e.key) == size - i
    )
    return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
        deduplicated
    )


def _json_type(tagged_value: Column) -> Column:
    return (
        F.when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("s"), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("float")
    )
