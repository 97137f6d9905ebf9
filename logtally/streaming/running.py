"""Utilities for starting, resuming and awaiting streaming queries."""

import logging
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logtally.folders import Folder
from logtally.schema import TRIGGER_SECONDS
from logtally.session import SHUFFLE_PARTITIONS, fixed_partitions, overridden

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1
_ROWS_PER_FILE = 100_000
_IDENTITY_FILE = "_identity"

_log = logging.getLogger(__name__)


def start_query(
    writer: DataStreamWriter, checkpoint: Folder, trigger_seconds: int | None
) -> StreamingQuery:
    """Start or resume a query. With no trigger interval, it processes the available data and stops."""
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    settings = {
        SHUFFLE_PARTITIONS: str(fixed_partitions(checkpoint.spark)),
        # Spark only closes windows and starts dropping late rows in a batch after the watermark advances.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }
    # A query copies the session config at startup, so a temporary override is enough.
    with overridden(checkpoint.spark, settings):
        return writer.option("checkpointLocation", checkpoint.path).start()


def write_batches(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each non-empty batch of a stateless stream."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def write_changes(
    aggregates: DataFrame, handler: BatchHandler, mode: str = "update"
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each non-empty batch of a stateful stream.

    Counting the cached batch evaluates every state partition exactly once. Spark requires this even
    for a replayed batch, which ``handler`` will skip. The row count is also used to coalesce a small
    batch into a single file.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if row_count := batch_df.count():
                handler(
                    batch_df.coalesce(math.ceil(row_count / _ROWS_PER_FILE)), batch_id
                )

    return aggregates.writeStream.outputMode(mode).foreachBatch(process_batch)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def await_queries(queries: Sequence[StreamingQuery], until_all_end: bool) -> None:
    """Wait for any query to terminate (or all, if ``until_all_end``), then stop the rest.

    Query failures are propagated. While waiting, a warning is logged for each batch in which the
    watermark dropped rows.
    """
    is_done = all if until_all_end else any
    last_batch_ids = [-1] * len(queries)
    try:
        while True:
            terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]
            last_batch_ids = list(map(_log_watermark_drops, queries, last_batch_ids))
            if is_done(terminated):
                return
    finally:
        for query in queries:
            query.stop()


def _log_watermark_drops(query: StreamingQuery, last_batch_id: int) -> int:
    """Warn about rows dropped by the watermark after ``last_batch_id``, and return the latest batch ID seen."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_batch_id:
        return last_batch_id
    for progress in query.recentProgress:
        # An idle query reports progress under its next batch ID, so check that the batch actually ran.
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            last_batch_id = progress.batchId
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                _log.warning(
                    "Query %s, batch %d: the watermark %s dropped %d late rows or partial counts",
                    *(
                        query.id,
                        last_batch_id,
                        progress.eventTime.get("watermark"),
                        dropped_count,
                    ),
                )
    return last_batch_id


@dataclass
class StreamJob(ABC):
    """Base class for streaming jobs over the log topic that store their checkpoint and results in one directory.

    A new instance with the same ``folder`` resumes from the existing checkpoint.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that defines the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start the job in the background.

        Raises ``ValueError`` if results exist without the checkpoint that produced them. A different
        checkpoint assigns different batch IDs, so the tables would treat new batches as replays.
        """
        job_dir = Folder(self.spark, self.folder)
        checkpoint = job_dir / "checkpoint"
        has_results = any(
            name != "checkpoint" and not name.startswith("_")
            for name in job_dir.names()
        )
        if not has_results and not job_dir.has(_IDENTITY_FILE):
            if not checkpoint.has(_IDENTITY_FILE):
                checkpoint.write_note(_IDENTITY_FILE, uuid.uuid4().hex)
            job_dir.write_note(_IDENTITY_FILE, checkpoint.read_note(_IDENTITY_FILE))
        expected_id = job_dir.read_note(_IDENTITY_FILE)
        if expected_id is None or expected_id != checkpoint.read_note(_IDENTITY_FILE):
            raise ValueError(
                f"{self.folder} lacks the checkpoint of its results; restore it or use a new folder"
            )
        return start_query(self.writer(stream), checkpoint, trigger_seconds)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the results."""
        await_queries([self.start(stream, trigger_seconds=None)], until_all_end=True)
        return self.read()
