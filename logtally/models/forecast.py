"""Forecast each service's hourly request volume.

Each prediction scales the global seasonal profile (by hour of day and weekday/weekend) to the service's
volume, then corrects for the service's own deviation from that profile. Spikes are treated as
non-recurring and clipped before fitting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import zero_if_null
from logtally.functions.utc import (
    HOUR,
    Instant,
    at,
    in_time_range,
    instant,
    utc_date,
    utc_hour,
)
from logtally.operators.counts import group_by_bucket
from logtally.operators.events import filter_named_services, timed

# Pseudo-count that shrinks each service's seasonality toward the global profile.
_PRIOR_EVENTS = 20.0
_SATURDAY = 5


def forecast_requests(
    logs: DataFrame, start: Instant, cutoff: Instant, end: Instant
) -> DataFrame:
    """Train on the hours in ``[start, cutoff)`` and forecast those in ``[cutoff, end)``.

    ``actual`` is returned for evaluation only and does not leak into the forecast.
    """
    hourly = materialize(
        _with_capped_counts(_build_hourly_grid(logs, start, cutoff, end)),
        "hourly-requests",
    )
    service_scale = zero_if_null(
        F.try_divide(_training_sum("observed"), _training_sum("rhythm"))
    )
    return (
        hourly.join(F.broadcast(_global_seasonality(hourly)), ["weekend", "hour"])
        .withColumn("expected", service_scale * F.col("rhythm"))
        .withColumn(
            "predicted",
            F.col("expected")
            * _correction_factor("hour")
            * _correction_factor("weekend"),
        )
        .filter(~F.col("is_training"))
        .select("service", "hour_start", "actual", "predicted")
    )


def _build_hourly_grid(
    logs: DataFrame, start: Instant, cutoff: Instant, end: Instant
) -> DataFrame:
    """Return zero-filled hourly ``actual`` counts for each service with events before the cutoff."""
    start_s, cutoff_s, end_s = (
        int(instant(bound).timestamp()) for bound in (start, cutoff, end)
    )
    if (
        start_s % HOUR
        or cutoff_s % HOUR
        or end_s % HOUR
        or not start_s < cutoff_s < end_s
    ):
        raise ValueError(
            "start, cutoff and end must be whole hours in increasing order"
        )
    is_training = F.col("hour_start") < at(cutoff)
    events = timed(filter_named_services(logs)).filter(
        in_time_range("event_time", start, end)
    )
    counts = group_by_bucket(events, HOUR, "hour_start").count()

    # Each service's map is bounded to one entry per hour of the period.
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_start", "count")))
    services = counts.groupBy("service").agg(
        by_hour.alias("by_hour"), F.bool_or(is_training).alias("known")
    )
    hour_starts = F.transform(
        F.sequence(F.lit(start_s), F.lit(end_s - HOUR), F.lit(HOUR)),
        F.timestamp_seconds,
    )
    grid = services.filter("known").withColumn("hour_start", F.explode(hour_starts))
    return grid.select(
        "service",
        "hour_start",
        zero_if_null(F.try_element_at("by_hour", F.col("hour_start"))).alias("actual"),
        is_training.alias("is_training"),
        utc_hour("hour_start").alias("hour"),
        (F.weekday(utc_date("hour_start")) >= _SATURDAY).alias("weekend"),
    )


def _with_capped_counts(grid: DataFrame) -> DataFrame:
    """Add ``observed``: training counts capped at twice the per-service, per-hour median plus a noise margin."""
    training_count = F.when(F.col("is_training"), F.col("actual"))
    median_count = F.median(training_count).over(Window.partitionBy("service", "hour"))
    upper_bound = 2 * median_count + 3 * (F.sqrt(median_count) + 1)
    return grid.withColumn(
        "observed", F.when(F.col("is_training"), F.least("actual", upper_bound))
    )


def _global_seasonality(hourly: DataFrame) -> DataFrame:
    """Return the mean count by hour of day and weekday/weekend (at most 48 rows).

    A day type with no training data for an hour falls back to the other day type.
    """
    means = hourly.groupBy("weekend", "hour").agg(F.avg("observed").alias("rhythm"))
    fallback_mean = F.avg("rhythm").over(Window.partitionBy("hour"))
    return means.withColumn("rhythm", F.coalesce("rhythm", fallback_mean, F.lit(0.0)))


def _training_sum(value_col: str, *keys: str) -> Column:
    training_value = F.when(F.col("is_training"), F.col(value_col))
    return zero_if_null(
        F.sum(training_value).over(Window.partitionBy("service", *keys))
    )


def _correction_factor(key: str) -> Column:
    """Return the smoothed ratio of observed to expected training counts per service and ``key``."""
    observed = _training_sum("observed", key)
    expected = _training_sum("expected", key)
    return (observed + _PRIOR_EVENTS) / (expected + _PRIOR_EVENTS)
