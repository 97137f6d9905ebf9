"""Scenario catalog queries and synthetic event generation."""

from pyspark.sql import DataFrame, SparkSession

from logtally.jobs.emit import EventEmitter
from logtally.operators import catalog, synthesis
from logtally.operators.events import to_wire_format
from logtally.plans.outputs import new_output_folder, write_output
from logtally.sources.datasets import read_table
from logtally.sources.topics import open_topic


def list_service_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per service with its actions in catalog order and return the flattened listing."""
    listing_df = catalog.service_listing(read_table(spark, data_dir, "scenarios"))
    return catalog.flatten_listing(write_output(listing_df, "service-listing"))


def validate_emit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each emit request against the catalog and resolve its burst size and scenario."""
    requests_df = read_table(spark, data_dir, "emit_requests")
    validated_df = synthesis.validate_requests(
        requests_df, read_table(spark, data_dir, "scenarios")
    )
    scenario_cols = [
        f"scenario.{field}"
        for field in ("scenario_id", "level", "message", "status_code")
    ]
    return validated_df.select(
        "request_id", "outcome", "http_status", "events", *scenario_cols
    )


def emit_requested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events for valid requests and record the rejected requests."""
    output_dir = new_output_folder(spark, "emit")
    emitter = EventEmitter(spark, open_topic(f"{output_dir}/topic"), output_dir)
    requests_df = read_table(spark, data_dir, "emit_requests")
    return emitter.serve(requests_df, read_table(spark, data_dir, "scenarios"))


def publish_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored logs to a topic in the producers' wire format and return the payloads."""
    payloads_df = to_wire_format(read_table(spark, data_dir, "service_logs"))
    open_topic(new_output_folder(spark, "topic")).publish(payloads_df)
    return payloads_df.select("log_id", "payload")


def generate_weighted_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a load-test table with as many rows as the stored logs and return each scenario's frequency."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    row_count = read_table(spark, data_dir, "service_logs").count()
    events_df = write_output(
        synthesis.generate_logs(scenarios_df, row_count, "2024-03-06"), "generated-logs"
    )
    return synthesis.compare_scenario_frequencies(events_df, scenarios_df, row_count)


def scenario_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's observed frequency with the share expected from its level's weight."""
    logs_df = read_table(spark, data_dir, "service_logs")
    return catalog.compute_distribution_drift(
        logs_df, read_table(spark, data_dir, "scenarios")
    )
