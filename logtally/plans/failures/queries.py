"""Incident and cascading failure analysis."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import alerts, failures, incidents
from logtally.sources.datasets import read_table


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affected service's traffic, errors and latency during each reported incident."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return incidents.compute_incident_impact(
        logs_df, read_table(spark, data_dir, "incidents")
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five error thresholds, counting true-positive alerts and detected incidents for each."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return incidents.backtest_thresholds(
        logs_df, read_table(spark, data_dir, "incidents"), [0, 5, 10, 30, 100]
    )


def unticketed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert episodes with no matching incident ticket."""
    episodes_df = alerts.find_error_episodes(
        read_table(spark, data_dir, "service_logs")
    )
    return incidents.find_unticketed_episodes(
        episodes_df, read_table(spark, data_dir, "incidents")
    )


def explain_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most over-represented log patterns during each incident as its likely causes."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return incidents.rank_likely_causes(
        logs_df, read_table(spark, data_dir, "incidents")
    )


def co_failing_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that fail in the same minutes, which may indicate shared dependencies."""
    return failures.find_co_failures(_read_failing_minutes(spark, data_dir))


def failure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services that are linked by co-failures, directly or transitively."""
    return failures.find_failure_groups(_read_failing_minutes(spark, data_dir))


def failure_origin_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services as likely origins of cascading failures by propagating scores to those that failed earlier."""
    return failures.rank_failure_origins(_read_failing_minutes(spark, data_dir))


def _read_failing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return failures.failing_minutes(read_table(spark, data_dir, "service_logs"))
