"""Dashboard and audit queries over stored count documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.grading import is_error
from logtally.functions.utc import DAY, HOUR, MINUTE
from logtally.jobs.inventory import report_indices
from logtally.operators import dashboard, documents
from logtally.operators.dashboard import View
from logtally.operators.documents import (
    DOCUMENT_KEY,
    ERROR_INDEX_PATTERN,
    REQUEST_INDEX_PATTERN,
    get_current_versions,
    filter_by_index_pattern,
)
from logtally.operators.events import decode_levels, timed
from logtally.plans.outputs import new_output_folder, write_output
from logtally.plans.settings import CHARTED_SERVICES
from logtally.schema import ERROR, SCHEMAS
from logtally.sources.datasets import read_table
from logtally.sources.stores import open_store
from logtally.sources.tables import SnapshotTable


def error_status_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly error counts for the charted services, classified as normal, warning or critical."""
    view = View("2024-01-30", "2024-02-18", HOUR, CHARTED_SERVICES)
    return dashboard.chart_documents(
        read_table(spark, data_dir, "error_count_docs"), ERROR_INDEX_PATTERN, view
    )


def filled_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an error histogram with 30-minute buckets, filling empty buckets with zeros."""
    view = View("2024-01-28T12:10", "2024-02-18", 30 * MINUTE, CHARTED_SERVICES)
    return dashboard.build_zero_filled_histogram(
        get_current_versions(_read_error_documents(spark, data_dir)), view
    )


def top_services_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top ten services by error document count as nested rows and return them flattened."""
    nested_df = dashboard.service_tree(
        get_current_versions(_read_error_documents(spark, data_dir)), DAY
    )
    return dashboard.flatten_tree(write_output(nested_df, "service-tree"))


def refresh_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart for each saved view, using a bucket interval suited to its time range."""
    views_df = read_table(spark, data_dir, "dashboard_views")
    return dashboard.refresh_views(
        get_current_versions(_read_error_documents(spark, data_dir)), views_df
    )


def search_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for stored document versions with at least 3 errors and flag the current ones."""
    view = View(
        "2024-02-01", "2024-02-15", services=CHARTED_SERVICES, where="error_count >= 3"
    )
    matches_df = dashboard.browse_documents(
        _read_error_documents(spark, data_dir), view
    )
    return matches_df.select(
        "doc_id", "index_name", "window_start", "service", "error_count", "is_current"
    )


def latest_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest documents of each series as a freshness check."""

    def preview_series(series: str, measure: str) -> DataFrame:
        latest_df = documents.preview_latest_documents(
            read_table(spark, data_dir, f"{measure}_docs")
        )
        event_count = F.col(measure).cast("long").alias("events")
        return latest_df.select(
            F.lit(series).alias("series"), "place", "doc_id", *DOCUMENT_KEY, event_count
        )

    return preview_series("errors", "error_count").unionByName(
        preview_series("requests", "request_count")
    )


def union_count_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request counts partitioned by index, then combine the indices matching a wildcard into one series."""
    table = SnapshotTable(
        spark, new_output_folder(spark, "indices"), SCHEMAS["request_count_docs"]
    )
    table.replace(
        read_table(spark, data_dir, "request_count_docs"), partition_by=["index_name"]
    )
    # The wildcard filters on the partition column, so partition pruning skips the other indices.
    matches_df = filter_by_index_pattern(table.read(), REQUEST_INDEX_PATTERN)
    return documents.sum_across_indices(
        get_current_versions(matches_df), "request_count"
    )


def read_search_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both count series into a store, query by index pattern and time range, and summarize each index."""
    errors_df, requests_df = (
        read_table(spark, data_dir, f"{kind}_count_docs")
        for kind in ("error", "request")
    )
    store = open_store(spark, new_output_folder(spark, "search-store"))
    store.load(errors_df.unionByName(requests_df, allowMissingColumns=True))
    return report_indices(store, "2024-01-30", "2024-02-18")


def calendar_request_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored request counts by calendar day, week and month."""
    return documents.rollup_by_calendar_period(
        get_current_versions(_read_request_documents(spark, data_dir))
    )


def overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where summing all stored versions would inflate the charted error count and its status."""
    return documents.find_overcounts(_read_error_documents(spark, data_dir))


def stored_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-window error rates from stored error and request counts, flagging inconsistencies."""
    errors_df = _read_error_documents(spark, data_dir)
    requests_df = _read_request_documents(spark, data_dir)
    return documents.compute_window_error_rates(
        get_current_versions(errors_df), get_current_versions(requests_df)
    )


def unified_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored counts, the lake and the live topic into one daily error series per service."""
    documents_df = get_current_versions(_read_error_documents(spark, data_dir))
    lake_df = timed(read_table(spark, data_dir, "service_logs").filter(is_error()))
    topic_df = timed(
        decode_levels(read_table(spark, data_dir, "topic_messages"), ERROR)
    )
    counts_df = documents_df.withColumnsRenamed(
        {"window_start": "event_time", "error_count": "errors"}
    )
    return documents.combine_daily_errors(
        [
            ("documents", None, counts_df),
            ("lake", "2024-02-19", lake_df.withColumn("errors", F.lit(1))),
            ("topic", "2024-03-04", topic_df.withColumn("errors", F.lit(1))),
        ]
    )


def _read_error_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_index_pattern(
        read_table(spark, data_dir, "error_count_docs"), ERROR_INDEX_PATTERN
    )


def _read_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_index_pattern(
        read_table(spark, data_dir, "request_count_docs"), REQUEST_INDEX_PATTERN
    )
