"""The log topic, backed by Kafka or a directory.

Both are read as messages with ``partition_id``, ``msg_offset``, ``broker_time`` and ``payload``,
and both publish from a ``payload`` column. Messages have no key.
"""

import json
import posixpath
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.folders import Folder, escape_glob, to_stream_glob
from logtally.functions.utc import DAY, HOUR, MINUTE
from logtally.schema import MESSAGE_SCHEMA

# monotonically_increasing_id stores a row's position within its task in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package on the classpath.

    ``options``, such as security settings or ``minPartitions``, are passed to the connector and override the defaults.
    """

    brokers: str
    name: str
    max_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self, start_position: str = "") -> dict[str, str]:
        """Return the Kafka source options. Offsets lost to retention are skipped instead of failing the query."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **self.options,
        }
        if start_position:
            options["startingOffsets"] = start_position
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options. By default, all in-sync replicas must acknowledge each message."""
        defaults = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        return defaults | self.options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        records = (
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )
        return from_kafka_records(records)

    def read_tail(self, spark: SparkSession, min_messages: int) -> DataFrame:
        """Read the shortest lookback (minute, hour or day) with at least ``min_messages``, else the whole topic."""
        for lookback_seconds in (MINUTE, HOUR, DAY):
            start_ms = str(round((time.time() - lookback_seconds) * 1000))
            options = self.read_options("earliest") | {
                "startingOffsetsByTimestampStrategy": "latest"
            }
            records = (
                spark.read.format("kafka")
                .options(**options, startingTimestamp=start_ms)
                .load()
            )
            if records.limit(min_messages).count() == min_messages:
                return from_kafka_records(records)
        return self.read(spark)

    def read_stream(self, spark: SparkSession, start_position: str = "") -> DataFrame:
        """Read messages as a stream. An existing checkpoint takes precedence over ``start_position``."""
        records = (
            spark.readStream.format("kafka")
            .options(**self.read_options(start_position))
            .load()
        )
        return from_kafka_records(records)

    def end_position(self, spark: SparkSession) -> str:
        """Return the start position that skips the existing backlog."""
        return "latest"

    def publish(self, payloads: DataFrame) -> None:
        """Publish each payload as one message."""
        values = payloads.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic whose messages arrive as new Parquet files. ``max_per_batch`` limits files, not messages."""

    path: str
    max_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(escape_glob(self.path))

    def read_tail(self, spark: SparkSession, min_messages: int) -> DataFrame:
        """Read the whole topic, since the latest ``min_messages`` messages could be in any file."""
        return self.read(spark)

    def read_stream(self, spark: SparkSession, start_position: str = "") -> DataFrame:
        """Read messages as a stream, from the beginning or from a position returned by ``end_position``."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        df = reader.parquet(to_stream_glob(self.path))
        return (
            df.filter(~F.col("_metadata.file_name").isin(json.loads(start_position)))
            if start_position
            else df
        )

    def end_position(self, spark: SparkSession) -> str:
        """Return the start position that skips the backlog: a JSON list of file names the stream will not open."""
        if not Folder(spark, self.path).exists():
            return ""
        return json.dumps(
            sorted(map(posixpath.basename, self.read(spark).inputFiles()))
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish each payload as one message. Each task writes its own topic partition."""
        messages = payloads.select(
            F.xxhash64(F.lit(uuid.uuid4().hex), F.spark_partition_id()).alias(
                "partition_id"
            ),
            F.pmod(F.monotonically_increasing_id(), _ROWS_PER_TASK).alias("msg_offset"),
            F.current_timestamp().alias("broker_time"),
            F.col("payload").cast("binary"),
        )
        self.deliver(messages)

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their offsets and broker timestamps."""
        messages.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(location: str, max_per_batch: int | None = None) -> Topic:
    """Return the topic for a ``kafka://host:port[,host:port]/name[?option=value]`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location, max_per_batch)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(
            f"expected kafka://host:port/name, got kafka://{url.netloc}{url.path}"
        )
    return KafkaTopic(url.netloc, name, max_per_batch, dict(parse_qsl(url.query)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )
