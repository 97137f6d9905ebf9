"""Latency reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import latency
from logtally.plans.outputs import new_output_folder
from logtally.sources.datasets import read_table
from logtally.sources.tables import DailyTable


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latencies per service and day."""
    return latency.compute_daily_percentiles(
        read_table(spark, data_dir, "service_logs")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram per service and log level, using base-2 exponential buckets."""
    return latency.build_latency_histogram(read_table(spark, data_dir, "service_logs"))


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five slowest requests per service and day."""
    slowest_df = latency.get_slowest_requests(
        read_table(spark, data_dir, "service_logs")
    )
    request_cols = ("log_id", "response_time_ms", "level", "message", "status_code")
    return slowest_df.select("event_date", "service", "place", *request_cols)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per service for capacity planning."""
    return latency.compute_peak_concurrency(read_table(spark, data_dir, "service_logs"))


def stored_latency_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact latency summaries per service and day, and estimate weekly percentiles from them."""
    output_dir = new_output_folder(spark, "latency-summaries")
    table = DailyTable(spark, output_dir, latency.SUMMARY_SCHEMA, F.col("event_date"))
    table.replace_days(
        latency.build_daily_summaries(read_table(spark, data_dir, "service_logs"))
    )
    return latency.estimate_weekly_percentiles(table.read())


def latency_load_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of latency on load for each service."""
    return latency.fit_load_regression(read_table(spark, data_dir, "service_logs"))
