"""Replay recorded tables to streaming jobs, all at once or in batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from logtally.folders import create_scratch_folder
from logtally.functions.utc import Instant, in_time_range
from logtally.sources.datasets import read_table, stream_table, table_path
from logtally.sources.topics import FolderTopic


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded topic in place as a single-batch stream."""
    return stream_table(spark, data_dir, "topic_messages")


def replay_log_batches(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[Instant]
) -> Iterator[DataFrame]:
    """Replay the stored logs in batches split by arrival time at ``cutoffs``, yielding the stream after each."""
    logs_df = read_table(spark, data_dir, "service_logs")
    staging_dir = create_scratch_folder(spark, "inbox")
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = logs_df.filter(in_time_range("received_at", start, end))
        batch_df.write.mode("append").parquet(table_path(staging_dir, "service_logs"))
        yield stream_table(spark, staging_dir, "service_logs")


class Replay:
    """Replays the recorded topic incrementally by broker time, so a job can stop and resume partway through."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.recording = read_table(spark, data_dir, "topic_messages")
        self.topic = FolderTopic(create_scratch_folder(spark, "topic"))
        self._now: Instant | None = None

    def advance(self, until: Instant | None = None) -> DataFrame:
        """Publish pending messages with a broker time before ``until`` (all if None) and return the stream."""
        self.topic.deliver(
            self.recording.filter(in_time_range("broker_time", self._now, until))
        )
        self._now = until
        return self.topic.read_stream(self.spark)
