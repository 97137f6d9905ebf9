"""Message ingestion jobs: validation, compaction and lake repair."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logtally.folders import Folder, escape_glob, materialize, create_scratch_folder
from logtally.functions.columns import floor_div
from logtally.functions.utc import MINUTE, bucket_index, utc_date
from logtally.operators.events import decode, decode_utf8, with_event_time
from logtally.operators.ordered import with_preceding_aggregates
from logtally.operators.quality import with_rejection_reason
from logtally.operators.skew import (
    broadcast_or_salted_join,
    lookup_join,
    salt_bitmask,
    with_salt,
)
from logtally.schema import (
    LOG_COLUMNS,
    LOG_FIELDS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
)
from logtally.sources.lake import Archive, Lake
from logtally.sources.tables import SnapshotTable

_MISSING_MESSAGE_COLUMNS = (
    *MESSAGE_ID,
    "broker_time",
    "in_topic",
    "in_lake",
    "line_text",
)

# Offset ranges never cross a block boundary, which limits how many ranges each message is joined against.
_OFFSETS_PER_BLOCK = 256
_BLOCK_KEY = ("partition_id", "block")


class ValidatedMessages:
    """Clean and quarantine tables, stored in the partitions ``table=clean`` and ``table=quarantine``.

    Both are written in one pass and committed atomically, so each message is always in exactly one.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{MESSAGE_SCHEMA}, {LOG_COLUMNS}, event_time timestamp, reason string, table string"
        self._tables = SnapshotTable(spark, path, schema)

    def load(self, messages: DataFrame) -> None:
        """Validate the messages and overwrite both tables."""
        is_valid = F.isnull("reason")
        routed = with_rejection_reason(messages).withColumns(
            {
                "table": F.when(is_valid, "clean").otherwise("quarantine"),
                "payload": F.when(~is_valid, F.col("payload")),
                **{
                    field: F.when(is_valid, F.col(field))
                    for field in (*LOG_FIELDS, "event_time")
                },
            }
        )
        # Clean rows already fill whole files, so the write needs no shuffle.
        self._tables.replace(routed, partition_by=["table"])

    def clean(self) -> DataFrame:
        """Return the valid messages as typed events."""
        return self._table("clean").select(*MESSAGE_ORDER, *LOG_FIELDS, "event_time")

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw payload and rejection reason."""
        return self._table("quarantine").select(*MESSAGE_ORDER, "payload", "reason")

    def _table(self, name: str) -> DataFrame:
        return self._tables.read().filter(F.col("table") == name)


class CompactedLake:
    """The lake's lines as typed Parquet, compacted into a few large files per event date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LOG_COLUMNS}, event_time timestamp, line_text string, table string, event_date date"
        self._tables = SnapshotTable(spark, path, schema)

    def load(self, lake: Lake) -> None:
        """Overwrite the contents with the lake's lines, routing any that are not JSON objects to ``set_aside``."""
        is_object = F.col("is_object")
        routed = with_event_time(lake.decoded_lines()).withColumns(
            {
                "table": F.when(is_object, "events").otherwise("set_aside"),
                "event_date": utc_date("event_time"),
                "line_text": F.when(~is_object, F.col("line_text")),
            }
        )
        partition_cols = ["table", "event_date"]
        self._tables.replace(
            routed.hint("rebalance", *partition_cols), partition_by=partition_cols
        )

    def events(self) -> DataFrame:
        """Return the typed events. Events without an event time have a null date."""
        return (
            self._tables.read()
            .filter(F.col("table") == "events")
            .drop("table", "line_text")
        )

    def set_aside(self) -> DataFrame:
        """Return the malformed lines that could not be loaded."""
        return (
            self._tables.read()
            .filter(F.col("table") == "set_aside")
            .select("line_text")
        )


def missing_messages(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the messages missing from the lake, with their ``line_text``, ``in_topic`` and ``in_lake``.

    Lines have no offsets, so they are matched by content: of ``in_topic`` messages with identical
    payloads, the earliest ``in_lake`` are treated as archived. Counts are compared first, and only
    payloads with missing copies are parsed. The result is materialized, so later changes to the lake
    do not affect it.
    """
    spark = messages.sparkSession
    line_text = F.col("line_text")
    decoded = messages.select(*MESSAGE_ORDER, decode_utf8("payload").alias("line_text"))
    topic_messages = with_salt(decoded.filter(~line_text.contains("\n")), *MESSAGE_ID)
    payload_counts = (
        topic_messages.distinct()
        .unionByName(lines.select("line_text"), allowMissingColumns=True)
        .groupBy("line_text")
        .agg(
            F.count("msg_offset").alias("in_topic"),
            F.count_if(F.isnull("msg_offset")).alias("in_lake"),
            salt_bitmask(),
            *(F.min(column).alias(column) for column in MESSAGE_ORDER),
        )
    )
    deficits = decode(
        payload_counts.filter(F.col("in_topic") > F.col("in_lake")), "line_text"
    ).filter("is_object")

    # For a payload sent only once, the aggregated row is the missing message, so write it directly to the result.
    scratch = Folder(spark, create_scratch_folder(spark, "missing-messages"))
    state = F.when(F.col("in_topic") == 1, "missing").otherwise("resent").alias("state")
    deficits.select(*payload_counts.columns, state).write.mode("append").partitionBy(
        "state"
    ).parquet(scratch.path)
    missing_path, resent_path = (
        (scratch / f"state={name}").create().path for name in ("missing", "resent")
    )

    reader = spark.read.schema(payload_counts.schema)
    resent_counts = reader.parquet(escape_glob(resent_path)).drop(*MESSAGE_ORDER)
    _find_missing_duplicates(topic_messages, resent_counts).write.mode(
        "append"
    ).parquet(missing_path)
    return reader.parquet(escape_glob(missing_path)).select(*_MISSING_MESSAGE_COLUMNS)


def find_unarchived_messages(messages: DataFrame, archive: Archive) -> DataFrame:
    """Return the distinct messages whose partition and offset are not in the archive.

    Only ids are compared. Missing ids are collapsed into offset ranges, and payloads are then read
    only for the time range in which those messages reached the broker.
    """
    observation = Observation()
    ranges = _find_missing_offset_ranges(messages, archive).observe(
        observation, *_time_range_aggs()
    )
    ranges = materialize(ranges.select(*_BLOCK_KEY, "first", "last"), "absent-ranges")
    minute_bounds = observation.get
    if minute_bounds.get("since") is not None:
        since, until = (
            F.lit(minute_bounds[bound] * MINUTE).cast("timestamp")
            for bound in ("since", "until")
        )
        messages = messages.filter(
            F.isnull("broker_time") | F.col("broker_time").between(since, until)
        )
    candidates = lookup_join(_with_offset_blocks(messages), ranges, _BLOCK_KEY, "inner")
    return (
        candidates.filter(F.col("place").between(F.col("first"), F.col("last")))
        .select(messages.columns)
        .distinct()
    )


def repair(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append the messages missing from the lake and return them. Existing files are not modified.

    An archive is matched by offset, and a lake of raw payloads by content.
    """
    archive = lake.as_archive()
    if archive:
        missing = materialize(
            find_unarchived_messages(messages, archive), "missing-messages"
        )
    else:
        missing = missing_messages(messages, lake.lines())
    if not missing.isEmpty():
        (archive.add_repaired if archive else lake.append)(missing)
    return missing


def _find_missing_duplicates(
    messages: DataFrame, payload_counts: DataFrame
) -> DataFrame:
    """Return messages matching the materialized ``payload_counts``, except the earliest ``in_lake`` per payload."""
    candidates = broadcast_or_salted_join(
        messages, payload_counts, ["line_text"], is_stored=True
    ).distinct()
    candidates = materialize(
        candidates.select(*_MISSING_MESSAGE_COLUMNS), "short-messages"
    )

    # Ranking is only needed for payloads that already have some copies in the lake.
    partially_archived = candidates.filter(F.col("in_lake") > 0)
    duplicates = partially_archived.withColumns(
        {"digest": F.sha2("line_text", 256), "copies": F.lit(1)}
    )
    ranked = with_preceding_aggregates(
        duplicates, ["digest"], MESSAGE_ORDER, sums=["copies"]
    )
    unarchived = ranked.filter(F.col("copies_before") >= F.col("in_lake")).select(
        *_MISSING_MESSAGE_COLUMNS
    )
    return candidates.filter(F.col("in_lake") == 0).unionByName(unarchived)


def _find_missing_offset_ranges(messages: DataFrame, archive: Archive) -> DataFrame:
    """Return ranges of consecutive unarchived offsets, as ``first`` and ``last`` positions within a block.

    ``since`` and ``until`` bound their arrival in whole minutes, which shuffles less data than exact timestamps.
    """
    minute = bucket_index("broker_time", MINUTE)
    topic_ids = messages.select(
        *MESSAGE_ID, minute.alias("since"), (minute + 1).alias("until")
    )
    archived_ids = archive.read().select(*MESSAGE_ID, F.lit(True).alias("archived"))
    missing_ids = (
        topic_ids.unionByName(archived_ids, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID)
        .agg(F.bool_or("archived").alias("archived"), *_time_range_aggs())
        .filter(F.isnull("archived"))
    )
    range_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("place")
    )
    by_range = (
        _with_offset_blocks(missing_ids)
        .withColumn("run", range_id)
        .groupBy(*_BLOCK_KEY, "run")
    )
    return by_range.agg(
        F.min("place").alias("first"), F.max("place").alias("last"), *_time_range_aggs()
    )


def _with_offset_blocks(df: DataFrame) -> DataFrame:
    """Add each offset's ``block`` and its position within that block (``place``)."""
    offset = F.col("msg_offset")
    block = floor_div(offset, _OFFSETS_PER_BLOCK)
    position = F.pmod(offset, _OFFSETS_PER_BLOCK)
    return df.withColumns({"block": block, "place": position})


def _time_range_aggs() -> list[Column]:
    """Return aggregate expressions for the earliest ``since`` and the latest ``until``."""
    return [F.min("since").alias("since"), F.max("until").alias("until")]
