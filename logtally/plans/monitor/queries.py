"""End-to-end monitor runs, from the topic to the result tables and dashboard."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.utc import HOUR
from logtally.operators.counts import to_documents
from logtally.operators.dashboard import View, build_error_chart
from logtally.plans.outputs import new_output_folder
from logtally.plans.replay import Replay, replay_log_batches
from logtally.plans.settings import CHARTED_SERVICES, RESTART_TIME
from logtally.sources.datasets import table_path
from logtally.sources.results import ResultFolder
from logtally.streaming.accounting import AccountedCounts
from logtally.streaming.monitor import (
    MonitorConfig,
    read_counts,
    run_monitor,
    start_new_run,
)


def monitor_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on the topic and return error and request counts per 10-second window."""
    config = _build_monitor_config(spark, table_path(data_dir, "topic_messages"))
    run_monitor(spark, config)
    return to_documents(read_counts(spark, config))


def monitor_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both count series in a single streaming query that reads and parses the topic once."""
    config = replace(
        _build_monitor_config(spark, table_path(data_dir, "topic_messages")),
        single_pass=True,
    )
    run_monitor(spark, config)
    return read_counts(spark, config).drop("window_end")


def monitor_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the monitor at midnight and resume from its checkpoint without loss or duplicates, dropping late rows."""
    replay = Replay(spark, data_dir)
    config = _build_monitor_config(spark, replay.topic.path)
    replay.advance(RESTART_TIME)
    run_monitor(spark, config)
    replay.advance()
    run_monitor(spark, config)
    return read_counts(spark, config).drop("window_end")


def monitor_fresh_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new run 12 hours after an earlier one, counting only messages that arrive from then on."""
    replay = Replay(spark, data_dir)
    config = _build_monitor_config(spark, replay.topic.path)
    replay.advance("2024-03-04T12:00")
    run_monitor(spark, config)
    replay.advance(RESTART_TIME)
    start_new_run(spark, config)
    replay.advance()
    run_monitor(spark, config)
    return read_counts(spark, config).drop("window_end")


def monitor_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored logs in three batches and return a row count reconciliation per batch and service."""
    job = AccountedCounts(spark, new_output_folder(spark, "accounted-counts"))
    for stream_df in replay_log_batches(
        spark, data_dir, ["2024-02-24T12:00", "2024-02-29T12:00"]
    ):
        job.catch_up(stream_df)
    return job.read()


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw messages through stored 10-second error counts to the hourly status chart."""
    config = replace(
        _build_monitor_config(spark, table_path(data_dir, "topic_messages")),
        request_target=None,
    )
    run_monitor(spark, config)
    view = View("2024-03-04", "2024-03-06", HOUR, CHARTED_SERVICES)
    return build_error_chart(
        ResultFolder(spark, config.error_target, "error_count").read(view.days), view
    )


def _build_monitor_config(spark: SparkSession, source: str) -> MonitorConfig:
    output_dir = new_output_folder(spark, "monitor")
    return MonitorConfig(
        source=source,
        error_target=f"{output_dir}/error-counts",
        request_target=f"{output_dir}/request-counts",
        checkpoint=f"{output_dir}/checkpoints",
        trigger_seconds=None,
    )
