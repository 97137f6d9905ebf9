"""Log message text analysis."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import messages
from logtally.sources.datasets import read_table


def top_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's three most frequent error messages, with numbers masked."""
    return messages.get_top_error_patterns(read_table(spark, data_dir, "service_logs"))


def new_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error patterns that a service had not logged before the release on 1 March."""
    return messages.find_new_error_patterns(
        read_table(spark, data_dir, "service_logs"), since="2024-03-01"
    )


def collapse_repeated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each run of repeated log lines into one record with a repeat count."""
    return messages.collapse_repeats(read_table(spark, data_dir, "service_logs"))


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct messages per service to find high-cardinality sources."""
    return messages.estimate_distinct_messages(
        read_table(spark, data_dir, "service_logs")
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent messages that each account for at least 0.3% of log volume."""
    return messages.find_frequent_messages(read_table(spark, data_dir, "service_logs"))


def message_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster log messages that differ in individual tokens into families, each with a template."""
    return messages.find_message_families(read_table(spark, data_dir, "service_logs"))
