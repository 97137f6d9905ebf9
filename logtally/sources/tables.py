"""Tables on plain Parquet that stay consistent when a job crashes or a batch is replayed.

Overwriting a directory in place loses data if the job fails midway. Instead, each write goes to a new
directory, ``<number>-<kind>-<attempt>``, and becomes visible once its commit marker exists. The commit
number is the caller's batch or load number, so a replayed write is detected and skipped. Table types
differ only in which directories are read. A table supports one writer at a time and any number of readers.
"""

import re
from collections.abc import Collection, Container, Sequence
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.folders import Folder, ManagedFolder, escape_glob
from logtally.functions.utc import utc_date, utc_hour

# Retain a superseded directory for this many later writes so that in-flight reads can finish.
GRACE_WRITES = 100

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(r"(?P<number>\d+)-(?P<kind>[a-z]+)-[0-9a-f]+")
_CHANGES, _FOLDED = "changes", "folded"
_UNDATED = "undated"

# A date or its string form from ``days_of``; strings also cover years outside Python's date range.
Day = date | str


class CommitLog:
    """Numbered, immutable Parquet commit directories under one root. Listing them requires no schema."""

    kind: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.file_format = file_format
        self._columns = schema
        self._own: dict[int, ManagedFolder] = {}

    @cached_property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromDDL(self._columns)

    def folders(self) -> dict[int, Folder]:
        """Return the committed directories, keyed and ordered by commit number."""
        return {
            int(name.split("-")[0]): self.root / name
            for name, _ in self.root.glob(f"*/{_COMMIT_MARKER}")
        }

    def numbers(self) -> list[int]:
        """Return the commit numbers in ascending order."""
        return list(self.folders())

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max(self.folders(), default=-1)

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of ``rows`` to match the table schema."""
        return rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def write(
        self,
        rows: DataFrame,
        number: int | None,
        partition_by: Sequence[str] = (),
        subfolders: Collection[str] = (),
    ) -> None:
        """Commit rows to a new directory, using the next commit number by default.

        Repeating the latest number is a replay and is skipped. An earlier number cannot be a replay and is rejected.
        """
        # A stream tracks its last batch in memory, which avoids listing a long history on every write.
        last_commit = (
            max(self._own) if self._own and number is not None else self.last_number()
        )
        if number is None:
            number = last_commit + 1
        elif number == last_commit:
            return
        elif number < last_commit:
            raise ValueError(
                f"{self.root.path} is at write {last_commit}, so write {number} comes from another history"
            )
        folder = ManagedFolder(self.root, f"{number:010d}-{self.kind}")
        rows.write.partitionBy(*partition_by).save(folder.path, self.file_format)
        for name in subfolders:
            (folder / name).create()
        folder.mark(_COMMIT_MARKER)
        self._own[number] = folder

    def scan(self, folders: Collection[Folder]) -> DataFrame:
        """Read the given directories, or return an empty DataFrame if there are none."""
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        paths = [escape_glob(folder.path) for folder in folders]
        return (
            self.spark.read.schema(self.schema)
            .load(paths, self.file_format)
            .select(self.schema.fieldNames())
        )

    def release(self, needed: Container[int]) -> None:
        """Delete commits written by this instance that are past the retention window and not in ``needed``."""
        cutoff = max(self._own, default=0) - GRACE_WRITES
        for number in [n for n in self._own if n < cutoff and n not in needed]:
            self._own.pop(number).remove()

    def replaced_folders(self) -> list[str]:
        """List obsolete directories that no reader or replay needs, so the storage owner can delete them.

        For every table type, these include failed write attempts superseded by a later commit.
        """
        committed = self.folders()
        latest = max(committed, default=-1)
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.root.names()))
        attempts = {
            (self.root / match[0]).path
            for match in matches
            if int(match["number"]) <= latest
        }
        return sorted(attempts - {folder.path for folder in committed.values()})


class SnapshotTable(CommitLog):
    """A table that is fully overwritten by each write."""

    kind = "snapshot"

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with a new snapshot. ``rows`` may be derived from the table itself."""
        self.write(self.typed(rows), number, partition_by)
        # Keep the previous snapshot too, since a replay of this write reads from it.
        self.release(needed=sorted(self._own)[-2:])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one preceding commit number ``before``."""
        snapshots = [
            folder
            for number, folder in self.folders().items()
            if before is None or number < before
        ]
        return self.scan(snapshots[-1:])

    def replaced_folders(self) -> list[str]:
        return (
            super().replaced_folders()
            + [folder.path for folder in self.folders().values()][:-2]
        )


class AppendTable(CommitLog):
    """An append-only table."""

    kind = "append"

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows, unless a commit with this number already exists."""
        self.write(self.typed(rows), number)

    def read(self, numbers: Container[int] | None = None) -> DataFrame:
        """Read all rows, or only those from the given commits."""
        return self.scan(
            [
                folder
                for n, folder in self.folders().items()
                if numbers is None or n in numbers
            ]
        )


class PartitionedTable(CommitLog):
    """A table partitioned by ``period``, with dynamic partition overwrite semantics.

    Rows are rebalanced before writing, so a small partition gets one file and a large one is split across
    several tasks. Set ``in_order`` to skip that shuffle when the input is already ordered.
    """

    kind = "periods"
    unit: ClassVar[str] = "period"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        period: Column | None = None,
        in_order: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.in_order = in_order
        self.period_text = F.coalesce(F.lit(period).cast("string"), F.lit(_UNDATED))

    def replace_periods(
        self, rows: DataFrame, periods: Collection[Day] = (), number: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any other partitions listed in ``periods``."""
        output_df = self.typed(rows).withColumn(self.unit, self.period_text)
        if not self.in_order:
            output_df = output_df.hint("rebalance", self.unit)
        self.write(
            output_df,
            number,
            [self.unit],
            [f"{self.unit}={period}" for period in periods],
        )
        self.release(needed={max(versions) for versions in self._versions().values()})

    def read(self, periods: Collection[Day] | None = None) -> DataFrame:
        """Read all partitions, or only the given ones. Files in other partitions are never opened."""
        versions = self._versions()
        selected_periods = (
            versions.keys()
            if periods is None
            else versions.keys() & set(map(str, periods))
        )
        return self.scan(
            [
                versions[period][max(versions[period])]
                for period in sorted(selected_periods)
            ]
        )

    def periods(self) -> list[str]:
        """Return the sorted values of the existing partitions."""
        return sorted(self._versions())

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``rows``. These are calendar periods, so cardinality is bounded."""
        return [row[0] for row in rows.select(self.period_text).distinct().collect()]

    def replaced_folders(self) -> list[str]:
        superseded = [
            folder.path
            for versions in self._versions().values()
            for folder in [*versions.values()][:-1]
        ]
        return super().replaced_folders() + superseded

    def _versions(self) -> dict[str, dict[int, Folder]]:
        number_by_path = {
            folder.path: number for number, folder in self.folders().items()
        }
        versions = {}
        for commit_dir, name in self.root.glob("*/*=*"):
            if (folder := self.root / commit_dir).path in number_by_path:
                versions.setdefault(name.partition("=")[2], {})[
                    number_by_path[folder.path]
                ] = (folder / name)
        return versions


class DailyTable(PartitionedTable):
    """A ``PartitionedTable`` partitioned by the date expression ``day``."""

    unit = "day"
    replace_days, days, days_of = (
        PartitionedTable.replace_periods,
        PartitionedTable.periods,
        PartitionedTable.periods_of,
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: Column,
        in_day_order: bool = False,
    ):
        super().__init__(spark, path, schema, day, in_day_order)
        self.day = day


class CompactingTable:
    """A streaming sink table that periodically compacts small per-batch commits into a larger one."""

    def __init__(self, changes: AppendTable, compacted: CommitLog):
        self._changes, self._folded = changes, compacted

    def numbers(self) -> list[int]:
        """Return the IDs of the batches that still have their own directory, in ascending order."""
        return self._changes.numbers()

    def last_number(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._changes.last_number(), self._folded.last_number())

    def replaced_folders(self) -> list[str]:
        """List obsolete directories that no reader or replay needs, so the storage owner can delete them."""
        last_compacted = self._folded.last_number()
        merged_paths = [
            folder.path
            for number, folder in self._changes.folders().items()
            if number < last_compacted
        ]
        return (
            merged_paths
            + self._changes.replaced_folders()
            + self._folded.replaced_folders()
        )

    def _pending(self) -> list[int]:
        last_compacted = self._folded.last_number()
        return [number for number in self._changes.numbers() if number > last_compacted]


class HistoryTable(CompactingTable):
    """An append-only table with compaction. Each row is written twice: with its batch, then on compaction."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold_every: int = 360
    ):
        super().__init__(
            *(
                AppendTable(spark, f"{path}/{name}", schema)
                for name in (_CHANGES, _FOLDED)
            )
        )
        self.fold_every = fold_every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch of rows. Replaying a batch is idempotent."""
        self._changes.append(rows, batch_id)
        if len(pending_ids := self._pending()) >= self.fold_every:
            self._folded.append(
                self._changes.read(pending_ids).hint("rebalance"), pending_ids[-1]
            )
            self._changes.release(needed=pending_ids)

    def read(self) -> DataFrame:
        """Read all rows, both compacted and pending."""
        compacted_dirs = self._folded.folders()
        last_compacted = max(compacted_dirs, default=-1)
        pending_dirs = [
            folder
            for number, folder in self._changes.folders().items()
            if number > last_compacted
        ]
        return self._folded.scan([*compacted_dirs.values(), *pending_dirs])


class UpsertTable(CompactingTable):
    """A merge-on-read table with one row per key, upserted in batches.

    Each batch only appends its changed rows. Every ``fold_every`` batches, these are compacted into the
    affected hourly partitions of ``time_key``, so a closed hour is never rewritten. For each key, the
    row with the highest ``version`` is kept: by default, the one from the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_key: str,
        version: str = "batch_id",
        fold_every: int = 30,
    ):
        self.root = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.version = version
        self.fold_every = fold_every
        self._day = F.coalesce(utc_date(time_key).cast("string"), F.lit(_UNDATED))
        hour = F.concat_ws(
            "T", self._day, F.lpad(utc_hour(time_key).cast("string"), 2, "0")
        )
        ddl = f"{schema}, batch_id bigint"
        super().__init__(
            AppendTable(spark, f"{path}/{_CHANGES}", ddl),
            PartitionedTable(spark, f"{path}/{_FOLDED}", ddl, hour),
        )

    def create(self) -> "UpsertTable":
        """Create the table if absent, or validate that its existing schema and partitioning match."""
        existing = self.root.read_note("_schema")
        expected = f"{self.schema}; by hour"
        if existing is None:
            self.root.write_note("_schema", expected)
        elif existing != expected:
            raise ValueError(f"{self.root.path} holds ({existing}), not ({expected})")
        return self

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Replaying a batch is idempotent."""
        self._changes.append(rows.withColumn("batch_id", F.lit(batch_id)), batch_id)
        if len(self._pending()) >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Compact pending batches into their hourly partitions without changing query results."""
        pending_ids = self._pending()
        if pending_ids:
            changes_df = self._changes.read(pending_ids)
            merged_df = self._folded.read(
                self._folded.periods_of(changes_df)
            ).unionByName(changes_df)
            self._folded.replace_periods(
                self._winners(merged_df), number=pending_ids[-1]
            )
            self._changes.release(needed=pending_ids)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered to the given days.

        Only the hourly partitions affected by pending batches are shuffled.
        """
        pending_ids = self._pending()
        changes_df, hours = self._changes.read(pending_ids), set(self._folded.periods())
        if days is not None:
            selected_days = set(map(str, days))
            changes_df = changes_df.filter(self._day.isin(selected_days))
            hours = {hour for hour in hours if hour.partition("T")[0] in selected_days}
        if not hours:
            return (
                self._winners(changes_df) if len(pending_ids) > 1 else changes_df
            ).drop("batch_id")
        affected_hours = self._folded.periods_of(changes_df)
        merged_df = self._winners(
            self._folded.read(affected_hours).unionByName(changes_df)
        )
        return (
            self._folded.read(hours - set(affected_hours))
            .unionByName(merged_df)
            .drop("batch_id")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(c, self.version).alias(c)
            for c in rows.columns
            if c not in self.keys
        ]
        return rows.groupBy(self.keys).agg(*latest_values).select(rows.columns)


def detect_table(folder: Folder) -> CommitLog | CompactingTable | None:
    """Detect a table from its directory layout, or return None. The result can be listed but not read."""
    names = folder.names()
    if _CHANGES in names and isinstance(
        changes := detect_table(folder / _CHANGES), AppendTable
    ):
        return CompactingTable(
            changes,
            detect_table(folder / _FOLDED)
            or AppendTable(folder.spark, (folder / _FOLDED).path),
        )
    kinds = {
        match["kind"] for match in map(_COMMIT_NAME_PATTERN.fullmatch, names) if match
    }
    matching_classes = (
        cls
        for cls in (SnapshotTable, AppendTable, PartitionedTable)
        if kinds == {cls.kind}
    )
    return next((cls(folder.spark, folder.path) for cls in matching_classes), None)
