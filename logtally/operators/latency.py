"""Latency percentiles, histograms, mergeable summaries and load analysis."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import floor_div
from logtally.functions.grading import has_valid_latency, latency_bucket
from logtally.functions.utc import HOUR, MICROS_PER_SECOND, MINUTE, utc_date
from logtally.operators.counts import group_by_bucket, group_by_date
from logtally.operators.events import timed
from logtally.operators.ordered import in_slices, cumulative_frame, top_n_per_group
from logtally.session import fixed_partitions

PERCENTILES = (50, 95, 99)

# Summary buckets grow by 2 percent, so 1,087 of them cover all 32-bit latencies within 1 percent.
_BUCKET_GROWTH_FACTOR = 1.02
_ZERO_BUCKET = -1
SUMMARY_SCHEMA = "event_date date, service string, buckets map<int,bigint>"

_VALUES_PER_BLOCK = 1 << 14
_EPSILON = 1e-6

# One task sweeps each service and period of this length: at most 10,000 timestamps at millisecond precision.
_SWEEP_SECONDS = 10


def filter_valid_latencies(logs: DataFrame) -> DataFrame:
    """Keep logs with both a valid latency and an event time."""
    return timed(logs.filter(has_valid_latency()))


def compute_daily_percentiles(logs: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles per service and day.

    Rows are first counted per millisecond value, so only a histogram needs to be sorted.
    """
    histogram = group_by_date(filter_valid_latencies(logs), "response_time_ms").agg(
        F.count("*").alias("events")
    )
    return _percentiles_from_histogram(
        histogram, ["event_date", "service"], "response_time_ms"
    )


def build_daily_summaries(logs: DataFrame) -> DataFrame:
    """Build one mergeable latency histogram with exponential buckets per service and day."""
    latency = F.col("response_time_ms")
    bucket = F.when(
        latency > 0, F.round(F.ln(latency) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    counts = group_by_date(
        filter_valid_latencies(logs), bucket.cast("int").alias("bucket")
    ).count()
    buckets = F.map_from_entries(F.collect_list(F.struct("bucket", "count")))
    return counts.groupBy("event_date", "service").agg(buckets.alias("buckets"))


def estimate_weekly_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate percentiles per service and week, within 1 percent, from the output of ``build_daily_summaries``."""
    week_start = F.trunc("event_date", "week").alias("week_start")
    buckets = summaries.select(
        "service", week_start, F.explode("buckets").alias("bucket", "events")
    )
    merged = buckets.groupBy("service", "week_start", "bucket").agg(
        F.sum("events").alias("events")
    )
    midpoint = F.when(F.col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
    )
    histogram = merged.withColumn("latency", midpoint)
    return _percentiles_from_histogram(
        histogram, ["service", "week_start"], "latency"
    ).drop("max_ms")


def build_latency_histogram(logs: DataFrame) -> DataFrame:
    """Build a latency histogram per service and level, with doubling bucket widths and cumulative shares."""
    grouped = logs.filter(has_valid_latency()).groupBy(
        "service", "level", latency_bucket().alias("band_ms")
    )
    group_window = Window.partitionBy("service", "level")
    share = F.sum("events").over(
        cumulative_frame(group_window.orderBy("band_ms"))
    ) / F.sum("events").over(group_window)
    return grouped.agg(F.count("*").alias("events")).withColumn(
        "cumulative_share", share
    )


def get_slowest_requests(logs: DataFrame, size: int = 5) -> DataFrame:
    """Return the ``size`` slowest requests per service and day."""
    requests = filter_valid_latencies(logs).withColumn(
        "event_date", utc_date("event_time")
    )
    order = [F.desc("response_time_ms"), "log_id"]
    return top_n_per_group(requests, ["event_date", "service"], order, size)


def compute_peak_concurrency(logs: DataFrame) -> DataFrame:
    """Compute each service's peak number of concurrent requests and when it was first reached.

    Uses a sweep line: a request contributes +1 at its start and -1 at its end, which is its event time.
    Deltas are summed per timestamp and swept independently in short periods. The partial results are
    then merged by hour, by equal-sized slice and finally by service.
    """
    requests = timed(logs.filter(F.col("response_time_ms") > 0))
    end = F.unix_micros("event_time")
    start = end - F.col("response_time_ms").cast("long") * 1000
    # Producers write whole seconds, so a short request's end can be derived from its start and need not be shuffled.
    is_short = end == _next_second(start)
    endpoints = F.stack(
        F.lit(2), start, F.lit(1), F.when(~is_short, end), F.lit(-1)
    ).alias("instant", "change")
    deltas = (
        requests.select("service", endpoints, is_short.alias("brief"))
        .filter(F.isnotnull("instant"))
        .groupBy("instant", "service")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("requests"),
            F.count_if("brief").alias("brief"),
        )
    )
    num_partitions = fixed_partitions(logs.sparkSession)
    # Restoring the ends of short requests can double the row count, so sort with twice as many partitions.
    all_deltas = _add_short_request_ends(
        _in_periods(deltas, _SWEEP_SECONDS, 2 * num_partitions)
    )
    period_peaks = _merge_partial_peaks(
        all_deltas.withColumn("peak", F.col("net")), "period"
    )
    # Slicing reads its input twice, so materialize it to avoid recomputing the sweeps.
    hourly_peaks = materialize(
        _merge_partial_peaks(_in_periods(period_peaks, HOUR, num_partitions), "period"),
        "hourly-peaks",
    )
    slice_peaks = _merge_partial_peaks(
        in_slices(hourly_peaks, ["service"], ["instant"]), "slice"
    )
    service_peaks = _merge_partial_peaks(slice_peaks)
    return service_peaks.select(
        "service", "requests", "peak", F.timestamp_micros("instant").alias("peak_at")
    )


def fit_load_regression(logs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of per-minute mean latency on request count for each service."""
    minute_stats = group_by_bucket(
        filter_valid_latencies(logs), MINUTE, "minute_start"
    ).agg(F.count("*").alias("load"), F.avg("response_time_ms").alias("latency"))
    load_varies = F.min("load") < F.max("load")
    coefficients = {
        "slope": F.regr_slope("latency", "load"),
        "intercept": F.regr_intercept("latency", "load"),
    }
    return minute_stats.groupBy("service").agg(
        F.count("*").alias("points"),
        *(
            F.when(
                load_varies, F.when(F.abs(value) > _EPSILON, value).otherwise(0.0)
            ).alias(name)
            for name, value in coefficients.items()
        ),
    )


def _next_second(epoch_micros: Column) -> Column:
    """Return the first whole second strictly after ``epoch_micros``, in epoch microseconds."""
    return (floor_div(epoch_micros, MICROS_PER_SECOND) + 1) * MICROS_PER_SECOND


def _add_short_request_ends(deltas: DataFrame) -> DataFrame:
    """Add end rows for short (``brief``) requests at the next whole second, which is never past the period's end."""
    columns = ("instant", "net", "requests")
    end_values = (
        F.when(F.col("brief") > 0, _next_second(F.col("instant"))),
        -F.col("brief"),
        F.lit(0).cast("long"),
    )
    stacked = F.stack(F.lit(2), *columns, *end_values).alias(*columns)
    return deltas.select("period", "service", stacked).filter(F.isnotnull("instant"))


def _in_periods(parts: DataFrame, seconds: int, num_partitions: int) -> DataFrame:
    """Repartition by period and service, adding the ``period`` column afterwards to keep it out of the shuffle."""
    period = floor_div(F.col("instant"), seconds * MICROS_PER_SECOND)
    return parts.repartition(num_partitions, period, "service").withColumn(
        "period", period
    )


def _merge_partial_peaks(parts: DataFrame, *group_cols: str) -> DataFrame:
    """Merge a service's consecutive partial results, each with a ``net`` delta and a local ``peak`` at ``instant``.

    Each local peak is offset by the requests still in flight from earlier parts. At equal timestamps,
    ends sort before starts so that back-to-back requests do not count as concurrent.
    """
    keys = [*group_cols, "service"]
    prior_in_flight = F.sum("net").over(
        cumulative_frame(Window.partitionBy(*keys).orderBy("instant", "net"))
    ) - F.col("net")
    adjusted = parts.withColumn("peak", F.col("peak") + prior_in_flight)
    return (
        adjusted.groupBy(*keys)
        .agg(F.sum("net").alias("net"), *_earliest_peak_aggs())
        .drop(*group_cols)
    )


def _earliest_peak_aggs() -> list[Column]:
    """Return aggregates for total ``requests``, the maximum ``peak`` and the earliest ``instant`` it occurs."""
    earliest_peak = F.min(F.struct((-F.col("peak")).alias("depth"), "instant"))
    requests = F.sum("requests").alias("requests")
    return [
        requests,
        (-earliest_peak.depth).alias("peak"),
        earliest_peak.instant.alias("instant"),
    ]


def _percentiles_from_histogram(
    histogram: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Compute nearest-rank percentiles from the number of ``events`` per key and value.

    Cumulative counts are computed within blocks and offset by the preceding blocks' totals, so no task
    sorts more than one block at a time, even if all of a hot key's values are distinct.
    """
    block_index = F.floor(F.col(value_col) / _VALUES_PER_BLOCK).alias("number")
    # Wrapping the keys in a struct makes the join null-safe.
    blocked = histogram.withColumn("block", F.struct(*keys, block_index))
    group_window = Window.partitionBy(*(F.col("block")[key] for key in keys))
    cumulative_size = F.sum("size").over(
        cumulative_frame(group_window.orderBy("block.number"))
    )
    block_offsets = (
        blocked.groupBy("block")
        .agg(F.sum("events").alias("size"))
        .withColumns(
            {
                "lower": cumulative_size - F.col("size"),
                "all_events": F.sum("size").over(group_window),
            }
        )
    )
    rank_in_block = F.sum("events").over(
        cumulative_frame(Window.partitionBy("block").orderBy(value_col))
    )
    ranked = blocked.join(block_offsets, "block").withColumn(
        "reached", F.col("lower") + rank_in_block
    )
    reaches_percentile = {
        p: F.col("reached") * 100 >= F.col("all_events") * p for p in PERCENTILES
    }
    return ranked.groupBy(*keys).agg(
        F.sum("events").alias("timed"),
        *(
            F.min(F.when(reaches_percentile[p], F.col(value_col))).alias(f"p{p}_ms")
            for p in PERCENTILES
        ),
        F.max(value_col).alias("max_ms"),
    )
