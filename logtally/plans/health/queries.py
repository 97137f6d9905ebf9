"""Health reports and alerts per service."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import alerts, health, precursors
from logtally.sources.datasets import read_table


def service_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic, errors, error rate, alarm state, status and latency per service."""
    return health.compute_hourly_health(read_table(spark, data_dir, "service_logs"))


def status_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily traffic by HTTP status class, showing mismatches between log level and status code."""
    return health.count_by_status_class(read_table(spark, data_dir, "service_logs"))


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each service's cumulative use of its monthly 20% error budget by day."""
    return health.compute_budget_burn(read_table(spark, data_dir, "service_logs"))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's hourly traffic and errors with the same hour a week earlier."""
    return health.compare_week_over_week(read_table(spark, data_dir, "service_logs"))


def error_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly errors against each service's own previous-day baseline, regardless of traffic volume."""
    return health.compute_spike_scores(read_table(spark, data_dir, "service_logs"))


def silent_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each service's logs."""
    return health.find_logging_gaps(read_table(spark, data_dir, "service_logs"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive minutes with more than 10 errors into one alert with a time range and severity."""
    return alerts.find_error_episodes(read_table(spark, data_dir, "service_logs"))


def error_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained error rates above 20% using a cumulative sum (CUSUM) of the excess."""
    return alerts.detect_cusum_alarms(read_table(spark, data_dir, "service_logs"))


def last_warning_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error to the same service's latest warning in the preceding five minutes."""
    return precursors.match_preceding_warnings(
        read_table(spark, data_dir, "service_logs")
    )
