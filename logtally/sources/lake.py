"""Data lake storage: JSON Lines directories, topic archives and SQL tables over both."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder, escape_glob, create_scratch_folder
from logtally.functions.utc import utc_date
from logtally.operators.events import decode, build_decode_sql, with_event_time
from logtally.schema import LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA, MESSAGE_ID

DATABASE = "logs_db"
TABLE = "service_logs"
ARCHIVE_TABLE = "archived_messages"

_NOT_BLANK_SQL = "trim(line_text) <> ''"
_ARCHIVE_MARKER = "_archive"
_ARCHIVE_COLUMNS = f"partition_id bigint, msg_offset bigint, {LOG_COLUMNS}, repaired boolean, event_date date"


class Lake:
    """An append-only directory of JSON Lines files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def as_archive(self) -> "Archive | None":
        """Return the lake as an ``Archive``, whose records carry message IDs, or None if it is not one."""
        file_format = Folder(self.spark, self.path).read_note(_ARCHIVE_MARKER)
        return Archive(self.spark, self.path, file_format) if file_format else None

    def append(self, lines: DataFrame) -> None:
        """Append the ``line_text`` values, unchanged, as new files."""
        if self.as_archive() or Folder(self.spark, self.path).has("_spark_metadata"):
            raise ValueError(
                f"a stream writes to {self.path}; Spark would not read loose lines there"
            )
        lines.select("line_text").write.mode("append").text(self.path, lineSep="\n")

    def lines(self) -> DataFrame:
        """Read every line of every file into a ``line_text`` column."""
        raw_df = self.spark.read.text(escape_glob(self.path), lineSep="\n")
        return raw_df.select(F.col("value").alias("line_text"))

    def decoded_lines(self) -> DataFrame:
        """Parse lines into log fields and ``is_object``, skipping empty and space-only lines."""
        return decode(self.lines().filter(_NOT_BLANK_SQL), "line_text")

    def logs(self) -> DataFrame:
        """Return the six log fields of each non-blank line."""
        return self.decoded_lines().select(*LOG_FIELDS)

    def declare_table(self, database: str = DATABASE, table: str = TABLE) -> str:
        """Register ``logs`` as a view in the catalog if absent, and return its qualified name.

        The external table ``<table>_lines`` points at the directory, and ``table`` is a persistent view over
        it with six commented columns. Spark's built-in JSON source would explode arrays and skip tab-only lines.
        Dropping either keeps the files. Raises ValueError if a conflicting table already exists.
        """
        view_name = _quote_qualified_name(database, table)
        if (
            self.spark.catalog.tableExists(view_name)
            and self.spark.catalog.getTable(view_name).tableType != "VIEW"
        ):
            raise ValueError(f"{view_name} is already declared as another table")
        definition = "(line_text string) USING text OPTIONS (lineSep '\\n', recursiveFileLookup true)"
        lines_table = _create_external_table(
            Folder(self.spark, self.path), database, f"{table}_lines", definition
        )
        columns = ", ".join(
            f"{field.name} COMMENT {_quote_literal(field.metadata['comment'])}"
            for field in LOG_SCHEMA
        )
        logs_sql = build_decode_sql(
            f"(SELECT line_text FROM {lines_table} WHERE {_NOT_BLANK_SQL})", "line_text"
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} ({columns}) AS {logs_sql}"
        )
        return view_name


class Archive:
    """A topic's messages and their offsets, partitioned by event date. Null dates get their own partition."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "json"):
        self.root = Folder(spark, path)
        self.file_format = file_format

    @staticmethod
    def records(messages: DataFrame) -> DataFrame:
        """Convert messages to archive records."""
        event_date = utc_date("event_time").alias("event_date")
        return with_event_time(decode(messages)).select(
            *MESSAGE_ID, *LOG_FIELDS, event_date
        )

    def create(self) -> "Archive":
        """Write the archive marker file if absent."""
        if not self.root.has(_ARCHIVE_MARKER):
            self.root.write_note(_ARCHIVE_MARKER, self.file_format)
        return self

    def take_in(self, staging_dir: Folder) -> None:
        """Move staged, date-partitioned files into the archive. Safe to retry after a crash."""
        for partition_dir, file_name in staging_dir.glob("event_date=*/part-*"):
            (staging_dir / partition_dir).move(file_name, self.root / partition_dir)

    def add_repaired(self, messages: DataFrame) -> None:
        """Append messages as new files, with ``repaired`` set to true."""
        records = self.records(messages).withColumn("repaired", F.lit(True))
        records.write.mode("append").partitionBy("event_date").save(
            self.root.path, self.file_format
        )

    def read(self) -> DataFrame:
        """Read all records. ``repaired`` is null for those written by the stream."""
        return self.root.spark.read.schema(_ARCHIVE_COLUMNS).load(
            escape_glob(self.root.path), self.file_format
        )

    def declare_table(
        self, database: str = DATABASE, table: str = ARCHIVE_TABLE
    ) -> str:
        """Register an external table if absent, discover new partitions, and return its qualified name."""
        definition = (
            f"({_ARCHIVE_COLUMNS}) USING {self.file_format} PARTITIONED BY (event_date)"
        )
        table_name = _create_external_table(self.root, database, table, definition)
        self.root.spark.catalog.recoverPartitions(table_name)
        return table_name


@contextmanager
def passing_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database and yield its name: ``logs_db``, with a unique suffix if that is taken.

    The database and its external tables are dropped on exit. Their files, and anything built on them, remain.
    """
    name = (
        f"{DATABASE}_{uuid.uuid4().hex}"
        if spark.catalog.databaseExists(DATABASE)
        else DATABASE
    )
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_quote_literal(create_scratch_folder(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _create_external_table(
    folder: Folder, database: str, table: str, definition: str
) -> str:
    spark = folder.spark
    table_name = _quote_qualified_name(database, table)
    location = folder.create().uri()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)}")
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {table_name} {definition} LOCATION {_quote_literal(location)}"
    )
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    catalog_location = next(
        row.data_type for row in details if row.col_name == "Location"
    )
    if Folder(spark, catalog_location).uri() != location:
        raise ValueError(f"{table_name} is already declared over {catalog_location}")
    spark.catalog.refreshTable(table_name)
    return table_name


def _quote_qualified_name(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
