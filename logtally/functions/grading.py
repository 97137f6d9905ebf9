"""Expressions for error classification, field validation and alert thresholds on counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.columns import ColumnOrName, as_column, floor_div
from logtally.schema import ERROR, LEVELS, WARN

# Exclusive thresholds for warning and critical error counts, and for the error rate alarm.
WARNING_ERROR_THRESHOLD = 10
CRITICAL_ERROR_THRESHOLD = 30
ALARM_THRESHOLD_PERCENT = 20


def is_error() -> Column:
    """Check whether the log level is exactly ERROR, regardless of status code."""
    return F.col("level") == ERROR


def is_warning() -> Column:
    """Check whether the log level is exactly WARN."""
    return F.col("level") == WARN


def has_valid_level() -> Column:
    """Check whether the log level is one of the three known levels. Never returns null."""
    return F.col("level").isNotNull() & F.col("level").isin(*LEVELS)


def has_valid_latency() -> Column:
    """Check whether the latency is non-null and non-negative. Never returns null."""
    return F.col("response_time_ms").isNotNull() & (F.col("response_time_ms") >= 0)


def has_valid_status() -> Column:
    """Check whether the status code is non-null and in the valid HTTP range. Never returns null."""
    return F.col("status_code").isNotNull() & F.col("status_code").between(100, 599)


def status_class() -> Column:
    """Classify the status code as ``1xx`` to ``5xx``, ``missing`` if null, or ``other`` if out of range."""
    status = F.col("status_code")
    class_label = F.concat(floor_div(status, 100).cast("string"), F.lit("xx"))
    return (
        F.when(has_valid_status(), class_label)
        .when(status.isNull(), "missing")
        .otherwise("other")
    )


def latency_bucket() -> Column:
    """Round the latency down to a power of two. Returns 0 for 0, and null if missing or negative."""
    latency = F.col("response_time_ms")
    # Add 0.5 so floating-point error in log2 cannot push an exact power of two into the bucket below.
    bucket = F.pow(2.0, F.floor(F.log2(latency + 0.5)))
    return F.when(has_valid_latency(), bucket.cast("int"))


def classify_severity(
    error_count: ColumnOrName,
    warning: int = WARNING_ERROR_THRESHOLD,
    critical: int = CRITICAL_ERROR_THRESHOLD,
) -> Column:
    """Classify an error count as normal, warning or critical. Both thresholds are exclusive."""
    error_count = as_column(error_count)
    return (
        F.when(error_count > critical, "critical")
        .when(error_count > warning, "warning")
        .otherwise("normal")
    )


def error_rate(error_count: ColumnOrName, event_count: ColumnOrName) -> Column:
    """Return the error percentage rounded half up to one decimal place, or null if there are no events.

    Integer arithmetic rounds ties exactly: 3 of 2000 gives 0.2, which floating point cannot guarantee.
    """
    error_count = as_column(error_count).cast("long")
    event_count = as_column(event_count).cast("long")
    return F.when(
        event_count > 0,
        floor_div(error_count * 2000 + event_count, event_count * 2) / 10.0,
    )


def exceeds_rate_threshold(
    rate: ColumnOrName, threshold: float = ALARM_THRESHOLD_PERCENT
) -> Column:
    """Check whether a rounded rate exceeds the threshold. Returns false for a null rate."""
    return F.coalesce(as_column(rate) > threshold, F.lit(False))


def error_rate_columns(
    error_count: ColumnOrName, event_count: ColumnOrName
) -> list[Column]:
    """Build the ``error_rate`` and ``alarm`` columns."""
    rate = error_rate(error_count, event_count)
    return [rate.alias("error_rate"), exceeds_rate_threshold(rate).alias("alarm")]
