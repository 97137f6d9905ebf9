"""Streaming jobs other than the monitor, each run against the recorded topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.outputs import new_output_folder
from logtally.plans.replay import Replay, stream_backlog
from logtally.plans.settings import RESTART_TIME
from logtally.schema import MESSAGE_ID
from logtally.sources.datasets import read_table, stream_table
from logtally.streaming import alerts, archive, boards, series


def archive_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream to the lake as JSON Lines partitioned by event date, and read it back."""
    job = archive.LakeArchive(spark, new_output_folder(spark, "archive"))
    return job.catch_up(stream_backlog(spark, data_dir))


def live_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals by service and level, along with the error rate and its alarm state."""
    job = boards.LiveStats(spark, new_output_folder(spark, "live-stats"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a statistics snapshot as rows: the total, counts by service and level, and the latest 50 events."""
    job = boards.LiveStats(spark, new_output_folder(spark, "live-stats"))
    job.catch_up(stream_backlog(spark, data_dir))
    return job.sections()


def stream_recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a feed of the latest 50 messages."""
    job = boards.RecentFeed(spark, new_output_folder(spark, "feed"))
    return job.catch_up(stream_backlog(spark, data_dir)).drop("broker_time")


def stream_service_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each service was last seen and flag those inactive for 10 minutes."""
    job = boards.ServiceLiveness(spark, new_output_folder(spark, "liveness"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate live events against the scenario catalog and count mismatches per service."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    job = boards.CatalogCheck(
        spark, new_output_folder(spark, "catalog-check"), catalog=scenarios_df
    )
    return job.catch_up(stream_backlog(spark, data_dir))


def upsert_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the append-only error document history into a table of the current count per window."""
    job = series.CurrentCounts(spark, new_output_folder(spark, "current-counts"))
    return job.catch_up(stream_table(spark, data_dir, "error_count_docs"))


def stream_count_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in two batches, appending a new version whenever a window's error count changes."""
    replay = Replay(spark, data_dir)
    job = series.CountVersions(spark, new_output_folder(spark, "count-versions"))
    job.catch_up(replay.advance(RESTART_TIME))
    # Batch IDs are not consecutive: Spark also assigns them to micro-batches that only advance the watermark.
    is_first_batch = F.col("batch_id") <= job.history.last_number()
    batch_no = F.when(is_first_batch, 1).otherwise(2).alias("batch_no")
    return job.catch_up(replay.advance()).select(
        batch_no, "window_start", "service", "error_count"
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window's counts once, after the window closes, for append-only sinks."""
    job = series.ClosedWindows(spark, new_output_folder(spark, "closed-windows"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the messages in a second replay batch that arrive after their window has closed."""
    replay = Replay(spark, data_dir)
    job = archive.LateRows(spark, new_output_folder(spark, "late-rows"))
    job.catch_up(replay.advance(RESTART_TIME))
    late_df = job.catch_up(replay.advance())
    return late_df.select(*MESSAGE_ID, "service", "level", "event_time", "watermark")


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each service's error rate and alarm state over a five-minute window that slides every minute."""
    job = series.SlidingErrorRate(spark, new_output_folder(spark, "sliding-rate"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate broker messages, then count requests and errors per window."""
    job = series.DeduplicatedCounts(spark, new_output_folder(spark, "deduplicated"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_approx_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate hourly latency percentiles per service without retaining the input rows."""
    job = series.HourlyLatency(spark, new_output_folder(spark, "hourly-latency"))
    return job.catch_up(stream_backlog(spark, data_dir)).withColumnRenamed(
        "window_start", "hour_start"
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert as soon as a service exceeds 10 errors in a window, with critical severity above 30."""
    job = alerts.ThresholdAlerts(spark, new_output_folder(spark, "threshold-alerts"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize errors with a 30-second inactivity gap, so each outage produces one record."""
    job = alerts.ErrorBursts(spark, new_output_folder(spark, "error-bursts"))
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a service's per-minute error rate exceeds twice its historical baseline from the lake."""
    history_df = read_table(spark, data_dir, "service_logs")
    job = alerts.BaselineDeviations(
        spark, new_output_folder(spark, "deviations"), history=history_df
    )
    return job.catch_up(stream_backlog(spark, data_dir))


def stream_warning_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect warnings followed by errors from the same service within 10 seconds."""
    job = alerts.WarningEscalations(spark, new_output_folder(spark, "escalations"))
    return job.catch_up(stream_backlog(spark, data_dir))
