"""Streaming jobs that keep individual open events as state, not just a running aggregate.

Spark's arbitrary stateful processing sends all rows for a key to one task, which a hot service key
would overload. These jobs instead keep open events in a small table that each batch adds to, so
they can apply any batch operator to them, with partial aggregation and skew handling.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from logtally.folders import scratch_scope
from logtally.functions.utc import add_seconds
from logtally.schema import ENVELOPE_COLUMNS
from logtally.sources.tables import SnapshotTable, UpsertTable
from logtally.streaming.running import StreamJob, write_batches
from logtally.streaming.windows import Tolerance


def get_previous_watermark(
    table: SnapshotTable,
    batch_id: int,
    tolerance: Tolerance,
    time_col: str = "event_time",
) -> Column | None:
    """Return the previous snapshot's maximum ``time_col`` minus the allowed lateness, or None if there is none."""
    if not any(snapshot_id < batch_id for snapshot_id in table.numbers()):
        return None
    latest_micros = (
        table.read(before=batch_id).agg(F.unix_micros(F.max(time_col))).first()[0]
    )
    return (
        None
        if latest_micros is None
        else add_seconds(
            F.timestamp_micros(F.lit(latest_micros)), -tolerance.late_seconds
        )
    )


@dataclass
class OpenEventsJob(StreamJob):
    """Recomputes and upserts the results for all open events after each batch.

    An event is open until the watermark reaches ``closes``. It is then evicted from state, or dropped
    as late if it arrives after that point. Redelivered messages are deduplicated.
    """

    tolerance: Tolerance = Tolerance()
    event_columns: ClassVar[str]

    @property
    @abstractmethod
    def table(self) -> UpsertTable:
        """The output table."""

    @abstractmethod
    def events(self, messages: DataFrame) -> DataFrame:
        """Extract the relevant events, with the message envelope columns and ``event_columns``."""

    @abstractmethod
    def closes(self) -> Column:
        """Return an event's expiry time: the latest event time that can still affect its results."""

    @abstractmethod
    def results(self, events: DataFrame) -> DataFrame:
        """Compute the results for the open events."""

    @cached_property
    def open_events(self) -> SnapshotTable:
        """Per-batch snapshots of the open events."""
        schema = f"{ENVELOPE_COLUMNS}, {self.event_columns}"
        return SnapshotTable(self.spark, f"{self.folder}/open-events", schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self.table.create()
        events = self.tolerance.admit(self.events(stream))
        return write_batches(self.open_events.typed(events), self._store)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self.open_events.read(before=batch_id).unionByName(batch_df)
        watermark = get_previous_watermark(self.open_events, batch_id, self.tolerance)
        if watermark is not None:
            events = events.filter(self.closes() > watermark)
        self.open_events.replace(events.distinct(), batch_id)
        with scratch_scope():
            self.table.upsert(
                self.results(self.open_events.read(before=batch_id + 1)), batch_id
            )
