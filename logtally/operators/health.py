"""Periodic health reports per service.

Each report first aggregates the logs by service and period. Window functions run only on these
aggregates, so their cost scales with the time range rather than with log volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.columns import floor_div, to_decimal, zero_if_null
from logtally.functions.grading import (
    ALARM_THRESHOLD_PERCENT,
    has_valid_latency,
    is_error,
    is_warning,
    error_rate_columns,
    classify_severity,
    status_class,
)
from logtally.functions.utc import HOUR, MICROS_PER_SECOND, MINUTE, WEEK
from logtally.operators.counts import group_by_bucket, group_by_date, traffic_aggs
from logtally.operators.events import filter_valid_events, timed
from logtally.operators.ordered import cumulative_frame


def compute_hourly_health(logs: DataFrame) -> DataFrame:
    """Compute traffic, errors, error rate, alarm, status and latency per service and hour."""
    events = F.count("*")
    errors = F.count_if(is_error())
    latency = F.when(has_valid_latency(), F.col("response_time_ms"))
    return group_by_bucket(timed(logs), HOUR, "hour_start").agg(
        events.alias("events"),
        F.count_if(is_warning()).alias("warnings"),
        errors.alias("errors"),
        *error_rate_columns(errors, events),
        classify_severity(errors).alias("status"),
        F.avg(latency).alias("mean_ms"),
        F.max(latency).alias("max_ms"),
    )


def count_by_status_class(logs: DataFrame) -> DataFrame:
    """Count events and errors per service, day and status class, with each class's share of daily traffic."""
    class_counts = group_by_date(timed(logs), status_class().alias("status_class")).agg(
        *traffic_aggs()
    )
    daily_total = F.sum("events").over(Window.partitionBy("event_date", "service"))
    return class_counts.withColumn("share", F.col("events") / daily_total)


def compute_budget_burn(
    logs: DataFrame, budget_percent: int = ALARM_THRESHOLD_PERCENT
) -> DataFrame:
    """Compute month-to-date error budget consumption per service and day."""
    daily_counts = group_by_date(timed(logs)).agg(*traffic_aggs())
    month_to_date = cumulative_frame(
        Window.partitionBy("service", F.trunc("event_date", "month")).orderBy(
            "event_date"
        )
    )
    spent = F.col("month_errors") * 100
    budget = F.col("month_events") * budget_percent
    return daily_counts.select(
        "service",
        "event_date",
        "events",
        "errors",
        F.sum("events").over(month_to_date).alias("month_events"),
        F.sum("errors").over(month_to_date).alias("month_errors"),
    ).withColumns({"budget_used": spent / budget, "exhausted": spent > budget})


def compare_week_over_week(logs: DataFrame) -> DataFrame:
    """Compare each service's hourly counts with the same hour one week earlier."""
    hourly_counts = group_by_bucket(timed(logs), HOUR, "hour_start").agg(
        *traffic_aggs()
    )
    service_window = Window.partitionBy("service").orderBy(F.unix_seconds("hour_start"))
    prior_week_window = service_window.rangeBetween(-WEEK, -WEEK)
    return hourly_counts.select(
        "service",
        "hour_start",
        "events",
        "errors",
        zero_if_null(F.sum("events").over(prior_week_window)).alias("prior_events"),
        zero_if_null(F.sum("errors").over(prior_week_window)).alias("prior_errors"),
    ).withColumn("traffic_ratio", F.try_divide("events", "prior_events"))


def compute_spike_scores(logs: DataFrame, baseline_hours: int = 24) -> DataFrame:
    """Compute the z-score of each hourly error count against the service's trailing baseline.

    Hours without errors contribute nothing to the sums, so they count as zeros without gap filling.
    """
    hourly_errors = group_by_bucket(
        timed(logs.filter(is_error())), HOUR, "hour_start"
    ).agg(F.count("*").alias("errors"))
    service_window = Window.partitionBy("service").orderBy(F.unix_seconds("hour_start"))
    baseline_window = service_window.rangeBetween(-baseline_hours * HOUR, -1)
    rolling_sums = hourly_errors.withColumns(
        {
            "total": zero_if_null(F.sum("errors").over(baseline_window)),
            "squares": zero_if_null(
                F.sum(to_decimal("errors") * to_decimal("errors")).over(baseline_window)
            ),
        }
    )
    mean = F.col("total") / baseline_hours
    scaled_variance = F.col("squares") * baseline_hours - to_decimal(
        "total"
    ) * to_decimal("total")
    stddev = F.sqrt(scaled_variance) / baseline_hours
    return rolling_sums.select(
        "service",
        "hour_start",
        "errors",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_deviation"),
        ((F.col("errors") - mean) / F.greatest(stddev, F.lit(1.0))).alias("score"),
    )


def find_logging_gaps(
    logs: DataFrame, threshold_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a service's consecutive events.

    Such a gap cannot fit inside a bucket as wide as the threshold, so only the first and last
    event of each bucket need to be compared.
    """
    buckets = group_by_bucket(
        filter_valid_events(logs), threshold_seconds, "bucket"
    ).agg(F.min("event_time").alias("gap_end"), F.max("event_time").alias("last_event"))
    previous_event_time = F.lag("last_event").over(
        Window.partitionBy("service").orderBy("bucket")
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        buckets.select("service", previous_event_time.alias("gap_start"), "gap_end")
        .filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
        .withColumn("gap_seconds", floor_div(gap_micros, MICROS_PER_SECOND))
    )
