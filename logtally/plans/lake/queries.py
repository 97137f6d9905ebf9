"""Data lake ingestion, queries and table maintenance."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.columns import zero_if_null
from logtally.functions.utc import DAY, HOUR, in_time_range
from logtally.jobs import ingest, upkeep
from logtally.operators.counts import traffic_aggs
from logtally.operators.documents import HISTORY_SCHEMA, to_history
from logtally.plans.outputs import new_output_folder, write_output
from logtally.plans.replay import stream_backlog
from logtally.schema import MESSAGE_ID
from logtally.sources.datasets import read_table
from logtally.sources.lake import Lake, passing_database
from logtally.sources.tables import SnapshotTable
from logtally.streaming.archive import LakeArchive

_TRAFFIC_BY_STATUS_SQL = """
    SELECT service, level, status_code,
           count(*) AS events, count(response_time_ms) AS timed, sum(response_time_ms) AS total_ms
    FROM {logs}
    GROUP BY service, level, status_code
"""

_MESSAGES_BY_DATE_SQL = """
    SELECT event_date, service,
           count(*) AS messages, count_if(level = 'ERROR') AS errors, count(repaired) AS repaired
    FROM (SELECT DISTINCT partition_id, msg_offset, event_date, service, level, repaired FROM {archive})
    GROUP BY event_date, service
"""


def lake_table_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare ``logs_db.service_logs`` over the lake's files and query it in SQL.

    The catalog is left as it was found. That leaves the files, which the answer reads.
    """
    lake = _build_lake(spark, data_dir)
    with passing_database(spark) as database:
        return spark.sql(
            _TRAFFIC_BY_STATUS_SQL.format(logs=lake.declare_table(database))
        )


def topic_to_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream with a simulated overnight outage, backfill from the topic, and count messages in SQL."""
    job = LakeArchive(spark, new_output_folder(spark, "archive"))
    during_outage = in_time_range("broker_time", "2024-03-04T18:00", "2024-03-05T06:00")
    job.catch_up(stream_backlog(spark, data_dir).filter(~during_outage))
    lake = Lake(spark, job.path)
    ingest.repair(lake, read_table(spark, data_dir, "topic_messages"))
    with passing_database(spark) as database:
        # Partition metadata is stored in the catalog, so materialize the result before the table is dropped.
        table = lake.as_archive().declare_table(database)
        return write_output(
            spark.sql(_MESSAGES_BY_DATE_SQL.format(archive=table)), "archive-counts"
        )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid messages into a clean table and return the quarantined ones with their rejection reasons."""
    tables = ingest.ValidatedMessages(spark, new_output_folder(spark, "validated"))
    tables.load(read_table(spark, data_dir, "topic_messages"))
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return tables.quarantine().select(*MESSAGE_ID, "reason", payload_bytes)


def compact_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's small JSON files into Parquet by event date and return the new table's manifest."""
    table = ingest.CompactedLake(spark, new_output_folder(spark, "compacted"))
    table.load(_build_lake(spark, data_dir))
    daily_groups = table.events().groupBy("event_date", "service")
    return daily_groups.agg(
        *traffic_aggs(),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        zero_if_null(F.sum(F.length("message"))).alias("message_chars"),
    )


def repair_lake_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic messages missing from the lake and report which ones were added."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    return ingest.repair(_build_lake(spark, data_dir), messages_df).drop("line_text")


def backfill_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six days from the lake into a count table that missed late rows, and return the table."""
    logs_df = read_table(spark, data_dir, "service_logs")
    table = upkeep.get_count_table(spark, new_output_folder(spark, "counts"))
    upkeep.write_on_time_counts(table, logs_df)
    upkeep.backfill(table, logs_df, date(2024, 2, 24), date(2024, 2, 29))
    return table.read()


def merge_late_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary from three incremental loads, merging late rows into days already written."""
    logs_df = read_table(spark, data_dir, "service_logs")
    table = upkeep.get_summary_table(spark, new_output_folder(spark, "daily-summary"))
    periods = pairwise([None, "2024-02-24T12:00", "2024-02-29T12:00", None])
    for load_id, (start, end) in enumerate(periods, start=1):
        upkeep.merge_load(
            table, logs_df.filter(in_time_range("received_at", start, end)), load_id
        )
    return table.read()


def downsample_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a count history to its current versions, downsampling older periods to hourly or daily counts."""
    table = SnapshotTable(
        spark, new_output_folder(spark, "count-history"), HISTORY_SCHEMA
    )
    table.replace(to_history(read_table(spark, data_dir, "request_count_docs")))
    upkeep.compact_history(table, [("2024-02-05", DAY), ("2024-02-12", HOUR)])
    return table.read().drop("doc_id")


def expire_old_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention, keeping errors five days longer, and count kept and removed rows per day and service."""
    table = upkeep.get_log_table(spark, new_output_folder(spark, "retained-logs"))
    table.replace_days(read_table(spark, data_dir, "service_logs"))
    removed_df = upkeep.delete_expired_logs(
        table, errors_before="2024-02-23T12:00", others_before="2024-02-28T12:00"
    )
    retained_df = table.read().select(table.day.alias("received_date"), "service")
    return (
        retained_df.unionByName(removed_df, allowMissingColumns=True)
        .groupBy("received_date", "service")
        .agg(
            F.count_if(F.isnull("removed")).alias("kept"),
            zero_if_null(F.sum("removed")).alias("removed"),
        )
    )


def sample_logs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified sample for long-term storage: all errors, 10% of warnings and 1% of other logs."""
    sampled_df = write_output(
        upkeep.sample_logs(read_table(spark, data_dir, "service_logs")), "thinned-logs"
    )
    return sampled_df.select("log_id", "service", "level", "weight")


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, new_output_folder(spark, "lake"))
    lake.append(read_table(spark, data_dir, "lake_lines"))
    return lake
