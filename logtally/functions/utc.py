"""Timestamp expressions that are independent of the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``date_format`` use the session time zone. These helpers use
epoch values or ``TIMESTAMP_NTZ`` instead, so jobs never need to reconfigure the caller's session.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName, as_column, floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

Instant = datetime | str

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant(value: Instant) -> datetime:
    """Convert an ISO 8601 string or datetime to a UTC datetime. Naive values are treated as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def at(value: Instant) -> Column:
    """Create a timestamp literal."""
    return F.lit(instant(value))


def in_time_range(
    timestamp: ColumnOrName, start: Instant | None, end: Instant | None
) -> Column:
    """Check whether ``timestamp`` is in ``[start, end)``. None leaves that side unbounded."""
    timestamp = as_column(timestamp)
    start_condition = F.lit(True) if start is None else timestamp >= at(start)
    return start_condition if end is None else start_condition & (timestamp < at(end))


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no time zone. Returns null for invalid input.

    The format is validated first because Spark's cast also accepts year-only and time-only strings.
    The producers' wire format is detected without a regular expression.
    """
    text = as_column(text)
    is_wire_format = (F.octet_length(text) == 19) & (F.substring(text, 11, 1) == "T")
    since_epoch = text.try_cast("timestamp_ntz") - F.expr(_NTZ_EPOCH)
    timestamp = F.when(
        is_wire_format,
        F.timestamp_seconds(since_epoch.cast("interval second").cast("long")),
    )
    for pattern, suffix in (
        (_DATE_PATTERN + _TIME_PATTERN + _ZONE_PATTERN, ""),
        (_DATE_PATTERN + _TIME_PATTERN, "Z"),
        (_DATE_PATTERN, "T00:00:00Z"),
    ):
        normalized = F.concat(F.trim(text), F.lit(suffix))
        timestamp = timestamp.when(
            text.rlike(rf"^ *{pattern} *\z"), normalized.try_cast("timestamp")
        )
    return timestamp


def bucket_index(timestamp: ColumnOrName, bucket_seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned bucket containing ``timestamp``."""
    return floor_div(F.unix_seconds(timestamp), bucket_seconds)


def floor_time(timestamp: ColumnOrName, bucket_seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, bucket_seconds))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(bucket_index(timestamp, HOUR), 24).cast("int")


def wire_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC, truncated to seconds with no zone suffix: ``2024-02-19T08:30:00``."""
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_NTZ_EPOCH))
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))


def iso_millis(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC with milliseconds and a zone suffix: ``2024-02-19T08:30:00.000Z``."""
    millis = F.lpad(F.pmod(F.unix_millis(timestamp), 1000).cast("string"), 3, "0")
    return F.concat(wire_timestamp(timestamp), F.lit("."), millis, F.lit("Z"))
