"""Data quality audits of the messages and fields sent by producers."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import quality
from logtally.sources.datasets import read_table


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets the consumer never received, which the monitor would silently skip."""
    return quality.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in producer payloads to show what the fixed schema drops."""
    return quality.profile_json_types(read_table(spark, data_dir, "topic_messages"))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log quality per service: bad timestamps, missing or invalid fields, and duplicate events."""
    return quality.profile_fields(read_table(spark, data_dir, "service_logs"))


def watermark_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many events each candidate watermark delay would drop, to help tune the monitor."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    return quality.estimate_watermark_drops(messages_df, delays=[0, 20, 60, 300, 3600])
