"""Stored count documents: an append-only history with a new version whenever a window's count changes.

Summing the raw history counts each window once per version. All operators here treat only the
version with the highest ``doc_id`` as current.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import zero_if_null
from logtally.functions.grading import error_rate_columns, classify_severity
from logtally.functions.text import matches_wildcard
from logtally.functions.utc import (
    HOUR,
    Instant,
    at,
    floor_time,
    in_time_range,
    instant,
    utc_date,
)
from logtally.operators.ordered import top_n
from logtally.operators.stats import PREVIEW_SIZE
from logtally.schema import WINDOW_SECONDS

ERROR_INDEX_PATTERN = "error-counts*"
REQUEST_INDEX_PATTERN = "request-counts*"
DOCUMENT_KEY = ("index_name", "window_start", "service")

HISTORY_SCHEMA = (
    "index_name string, service string, bucket_start timestamp, bucket_seconds int, "
    "windows bigint, request_count bigint, doc_id bigint"
)


def filter_by_index_pattern(documents: DataFrame, pattern: str) -> DataFrame:
    """Return documents whose index name matches a wildcard pattern."""
    return documents.filter(matches_wildcard("index_name", pattern))


def get_current_versions(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the latest version per index, window and service."""
    value_cols = [c for c in documents.columns if c not in (*DOCUMENT_KEY, "doc_id")]
    return documents.groupBy(*DOCUMENT_KEY).agg(
        F.max("doc_id").alias("doc_id"),
        *(F.max_by(c, "doc_id").alias(c) for c in value_cols),
    )


def with_current_flag(documents: DataFrame) -> DataFrame:
    """Add ``is_current``. Joining on the unique ``doc_id`` avoids skew from windows with many versions."""
    current_ids = get_current_versions(documents).select(
        "doc_id", F.lit(True).alias("is_current")
    )
    return documents.join(current_ids, "doc_id", "left").fillna({"is_current": False})


def sum_across_indices(series: DataFrame, count_col: str) -> DataFrame:
    """Sum current documents from multiple indices into one series."""
    return series.groupBy("window_start", "service").agg(
        F.count("*").alias("indices"), F.sum(count_col).alias(count_col)
    )


def summarize_indices(documents: DataFrame, count_col: str) -> DataFrame:
    """Summarize each index: total and current document counts, current ``events``, and window range."""
    windows = documents.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("versions"), F.max_by(count_col, "doc_id").alias("events")
    )
    return windows.groupBy("index_name").agg(
        F.sum("versions").alias("documents"),
        F.count("*").alias("current_documents"),
        F.sum("events").alias("events"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def preview_latest_documents(
    documents: DataFrame, size: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the latest ``size`` documents across all indices and versions."""
    order = [F.desc("window_start"), F.asc_nulls_last("service"), F.desc("doc_id")]
    return top_n(documents, order, size)


def rollup_by_calendar_period(series: DataFrame) -> DataFrame:
    """Roll up request counts per service by UTC day, week (starting Monday) and month.

    Weeks and months are summed from daily totals, so the documents are aggregated only once.
    """
    daily_counts = series.groupBy(utc_date("window_start").alias("day"), "service").agg(
        F.count("*").alias("doc_count"),
        F.sum("request_count").alias("requests"),
        F.max("request_count").cast("long").alias("peak"),
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    buckets = [
        F.struct(F.lit(g).alias("grain"), s.alias("bucket_date"))
        for g, s in period_starts.items()
    ]
    return (
        daily_counts.select("*", F.inline(F.array(*buckets)))
        .groupBy("grain", "bucket_date", "service")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("requests").alias("requests"),
            F.max("peak").alias("peak"),
        )
    )


def find_overcounts(documents: DataFrame) -> DataFrame:
    """Compare all-version and current error totals for each service and hour with superseded versions."""
    windows = documents.groupBy(*DOCUMENT_KEY).agg(
        (F.count("*") - 1).alias("superseded"),
        F.sum("error_count").alias("stored_errors"),
        F.max_by("error_count", "doc_id").alias("current_errors"),
    )
    hourly_counts = windows.groupBy(
        floor_time("window_start", HOUR).alias("hour_start"), "service"
    ).agg(
        *(F.sum(c).alias(c) for c in ("superseded", "stored_errors", "current_errors"))
    )
    return hourly_counts.filter(F.col("superseded") > 0).withColumns(
        {
            "stored_status": classify_severity("stored_errors"),
            "current_status": classify_severity("current_errors"),
        }
    )


def compute_window_error_rates(errors: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the error rate for each window present in either series of current counts.

    The two series drop late rows independently, so errors can exceed requests; such windows are
    flagged as ``inconsistent``.
    """
    combined = errors.unionByName(requests, allowMissingColumns=True)
    windows = combined.groupBy("window_start", "service").agg(
        zero_if_null(F.sum("error_count")).alias("errors"),
        zero_if_null(F.sum("request_count")).alias("requests"),
    )
    inconsistent = (F.col("errors") > F.col("requests")).alias("inconsistent")
    return windows.select("*", *error_rate_columns("errors", "requests"), inconsistent)


def to_history(documents: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Convert request documents to the history schema used by ``downsample``."""
    return documents.select(
        "index_name",
        "service",
        F.col("window_start").alias("bucket_start"),
        F.lit(window_seconds).alias("bucket_seconds"),
        F.lit(1).cast("long").alias("windows"),
        F.col("request_count").cast("long"),
        "doc_id",
    )


def downsample(history: DataFrame, tiers: Sequence[tuple[Instant, int]]) -> DataFrame:
    """Drop superseded versions and roll up old buckets into wider ones.

    Each ``(cutoff, seconds)`` tier sets a minimum width for buckets starting before the cutoff. The
    output uses the history schema, so it can be downsampled again as it ages.
    """
    bucket_width = F.col("bucket_seconds")
    for cutoff, seconds in tiers:
        if instant(cutoff).timestamp() % seconds:
            raise ValueError(f"{cutoff} would split a bucket of {seconds} seconds")
        bucket_width = F.greatest(
            bucket_width, F.when(F.col("bucket_start") < at(cutoff), seconds)
        )
    latest = get_current_versions(
        history.withColumnRenamed("bucket_start", "window_start")
    )
    widened = latest.withColumnRenamed("window_start", "bucket_start").withColumn(
        "bucket_seconds", bucket_width
    )
    bucket_start = floor_time("bucket_start", F.col("bucket_seconds")).alias(
        "bucket_start"
    )
    return widened.groupBy("index_name", "service", bucket_start, "bucket_seconds").agg(
        F.sum("windows").alias("windows"),
        F.sum("request_count").alias("request_count"),
        F.max("doc_id").alias("doc_id"),
    )


def combine_daily_errors(
    sources: Sequence[tuple[str, Instant | None, DataFrame]],
) -> DataFrame:
    """Combine successive data sources into one daily error series.

    Each source is a tuple of name, cutover time (None for the first) and a DataFrame with
    ``event_time``, ``service`` and ``errors``. A source is used until the next source's cutover.
    """
    source_dfs = []
    end_times = [start for _, start, _ in sources[1:]] + [None]
    for (name, start, df), end in zip(sources, end_times):
        filtered = df.filter(in_time_range("event_time", start, end))
        event_date = utc_date("event_time").alias("event_date")
        source_dfs.append(
            filtered.select(
                event_date, "service", F.lit(name).alias("source"), "errors"
            )
        )
    daily_groups = reduce(DataFrame.unionByName, source_dfs).groupBy(
        "event_date", "service", "source"
    )
    return daily_groups.agg(F.sum("errors").alias("errors"))
