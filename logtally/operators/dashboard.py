"""Error chart queries: window counts in a time range, re-bucketed per service and classified by severity.

A series contains current counts with ``window_start``, ``service`` and ``error_count``. It is
either a monitor result table or the output of ``get_current_versions`` on stored documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import sum_if
from logtally.functions.grading import classify_severity
from logtally.functions.utc import (
    MICROS_PER_SECOND,
    WEEK,
    Instant,
    at,
    bucket_index,
    date_range,
    floor_time,
    instant,
)
from logtally.operators.documents import (
    get_current_versions,
    filter_by_index_pattern,
    with_current_flag,
)
from logtally.operators.events import filter_named_services
from logtally.operators.ordered import top_n_with_total
from logtally.operators.skew import lookup_join

# Candidate bucket widths in seconds, and the target maximum number of buckets per chart.
AUTO_INTERVALS = (
    10,
    30,
    60,
    300,
    600,
    1800,
    3600,
    10800,
    43200,
    86400,
    604800,
    2592000,
)
AUTO_BUCKETS = 50


@dataclass(frozen=True)
class View:
    """The time range, bucket interval and filters of a dashboard.

    Includes windows starting between ``start`` and ``end`` inclusive, bucketed by ``interval_seconds``
    or an interval derived from the range. ``services`` is an exact-match allow-list, and ``where``
    is a user-supplied filter, given as a Column or SQL string.
    """

    start: Instant
    end: Instant
    interval_seconds: int | None = None
    services: Sequence[str] | None = None
    where: Column | str | None = None

    @property
    def bucket_seconds(self) -> int:
        """The configured interval, or the smallest one that keeps the chart readable."""
        if self.interval_seconds is not None and self.interval_seconds > 0:
            return self.interval_seconds
        span = (instant(self.end) - instant(self.start)).total_seconds()
        return next(
            (s for s in AUTO_INTERVALS if s * AUTO_BUCKETS >= span), AUTO_INTERVALS[-1]
        )

    @property
    def days(self) -> list[date]:
        """The UTC dates in the range, used to prune result table reads."""
        return date_range(instant(self.start).date(), instant(self.end).date())

    def in_range(self, series: DataFrame) -> DataFrame:
        """Apply the time range and user filter, but not the service allow-list."""
        filtered = series.filter(
            F.col("window_start").between(at(self.start), at(self.end))
        )
        return filtered if self.where is None else filtered.filter(self.where)

    def shows_service(self) -> Column:
        """Return whether a row's service is included in the chart. Null services are always excluded."""
        service = F.col("service")
        return (
            service.isNotNull()
            if self.services is None
            else service.isin(list(self.services))
        )

    def select(self, series: DataFrame) -> DataFrame:
        """Apply the time range, user filter and service allow-list."""
        return self.in_range(series).filter(self.shows_service())


def build_error_chart(series: DataFrame, view: View) -> DataFrame:
    """Build one time-ordered error series per service. Empty buckets are omitted."""
    bucket_start = floor_time("window_start", view.bucket_seconds).alias("bucket_start")
    buckets = (
        view.select(series)
        .groupBy("service", bucket_start)
        .agg(*_error_severity_aggs())
    )
    return buckets.orderBy("service", "bucket_start")


def chart_documents(documents: DataFrame, index_pattern: str, view: View) -> DataFrame:
    """Build the error chart from documents in the matching indices, ignoring superseded versions."""
    return build_error_chart(
        get_current_versions(filter_by_index_pattern(documents, index_pattern)), view
    )


def browse_documents(documents: DataFrame, view: View) -> DataFrame:
    """Return the stored documents in a view, including superseded versions, with an ``is_current`` flag.

    The user filter is applied last, because a filtered-out document still supersedes older versions.
    """
    return view.select(with_current_flag(replace(view, where=None).select(documents)))


def build_zero_filled_histogram(series: DataFrame, view: View) -> DataFrame:
    """Return every bucket in the time range, filling empty buckets with zeros.

    ``doc_count`` covers all services; the allow-list restricts only ``errors``.
    """
    bucket_seconds = view.bucket_seconds
    first_bucket, last_bucket = (
        int(instant(bound).timestamp() // bucket_seconds)
        for bound in (view.start, view.end)
    )
    time_spine = series.sparkSession.range(first_bucket, last_bucket + 1).select(
        F.timestamp_seconds(F.col("id") * bucket_seconds).alias("bucket_start")
    )
    bucketed = view.in_range(series).withColumn(
        "bucket_start", floor_time("window_start", bucket_seconds)
    )
    return (
        bucketed.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("bucket_start")
        .agg(
            F.count("window_start").alias("doc_count"),
            sum_if(view.shows_service(), "error_count").alias("errors"),
        )
    )


def service_tree(series: DataFrame, bucket_seconds: int, size: int = 10) -> DataFrame:
    """Return one row per time bucket, listing the top ``size`` services ranked by document count.

    The bucket-level ``doc_count`` includes null services and those outside the top ``size``.
    """
    bucketed = series.withColumn(
        "bucket_start", floor_time("window_start", bucket_seconds)
    )
    measures = {"doc_count": F.count("*"), "total_errors": F.sum("error_count")}
    top_services = top_n_with_total(bucketed, "bucket_start", "service", measures, size)
    return top_services.groupBy("bucket_start").agg(
        F.max("total").alias("doc_count"),
        F.sort_array(F.collect_list(F.struct("place", "service", *measures))).alias(
            "services"
        ),
    )


def flatten_tree(tree: DataFrame) -> DataFrame:
    """Explode a ``service_tree`` into one row per time bucket and service."""
    return tree.select(
        "bucket_start", F.inline("services"), F.col("doc_count").alias("bucket_docs")
    )


def refresh_views(series: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the chart for every saved view in a single pass over the series.

    Views are exploded by week to bin the range join, so each row joins only to views overlapping its week.
    """
    start = F.col("range_start")
    end = F.col("range_end")
    configured_interval = F.col("interval_seconds")
    auto_interval = _auto_interval(F.unix_micros(end) - F.unix_micros(start))
    weekly_views = (
        views.filter(start <= end)
        .withColumn(
            "bucket_seconds",
            F.when(configured_interval > 0, configured_interval).otherwise(
                auto_interval
            ),
        )
        .withColumn(
            "week",
            F.explode(F.sequence(bucket_index(start, WEEK), bucket_index(end, WEEK))),
        )
    )
    keyed_series = filter_named_services(series).withColumn(
        "week", bucket_index("window_start", WEEK)
    )
    matched = (
        lookup_join(keyed_series, weekly_views, ["week"], "inner")
        .filter(F.col("window_start").between(start, end))
        .filter(F.isnull("services") | F.array_contains("services", F.col("service")))
        .filter(
            F.isnull("min_error_count")
            | (F.col("error_count") >= F.col("min_error_count"))
        )
    )
    bucket_start = floor_time("window_start", F.col("bucket_seconds")).alias(
        "bucket_start"
    )
    return matched.groupBy("view_id", "bucket_seconds", bucket_start, "service").agg(
        *_error_severity_aggs()
    )


def _auto_interval(span_micros: Column) -> Column:
    candidates = (
        F.when(span_micros <= s * AUTO_BUCKETS * MICROS_PER_SECOND, s)
        for s in AUTO_INTERVALS
    )
    return F.coalesce(*candidates, F.lit(AUTO_INTERVALS[-1]))


def _error_severity_aggs() -> list[Column]:
    errors = F.sum("error_count")
    return [errors.alias("errors"), classify_severity(errors).alias("status")]
