"""Publish events to a topic, either in response to emit requests or from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.folders import Folder, materialize
from logtally.operators.events import encode
from logtally.operators.stats import count_by_service_and_level
from logtally.operators.synthesis import (
    expand_validated_requests,
    is_accepted,
    validate_requests,
)
from logtally.schema import SCHEMAS
from logtally.sources.tables import AppendTable
from logtally.sources.topics import Topic
from logtally.streaming.running import start_query, write_batches


class EventEmitter:
    """Publishes events to ``topic`` and records ``rejected`` requests and ``published`` counts under ``path``."""

    def __init__(self, spark: SparkSession, topic: Topic, path: str):
        self.topic = topic
        self.rejected = AppendTable(
            spark,
            f"{path}/rejected",
            f"{SCHEMAS['emit_requests']}, outcome string, http_status int",
        )
        self.published = AppendTable(
            spark, f"{path}/published", "service string, level string, events bigint"
        )

    def serve(
        self, requests: DataFrame, catalog: DataFrame, seed: int = 0
    ) -> DataFrame:
        """Validate the requests, then publish and return the events for the accepted ones.

        Event counts are recorded only after publishing succeeds.
        """
        validated_requests = materialize(
            validate_requests(requests, catalog), "judged-requests"
        )
        self.rejected.append(validated_requests.filter(~is_accepted()))
        events = expand_validated_requests(validated_requests, seed)
        self.topic.publish(encode(events))
        self.published.append(count_by_service_and_level(events))
        return events


def publish_stream(
    events: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger_seconds: int | None = 1,
) -> StreamingQuery:
    """Publish an event stream in the background. A batch interrupted by a crash is resent (at-least-once)."""
    writer = write_batches(encode(events), lambda batch_df, _: topic.publish(batch_df))
    return start_query(
        writer, Folder(events.sparkSession, checkpoint_dir), trigger_seconds
    )
