"""Schemas for log events, broker messages, input tables and count series."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LOG_SCHEMA = StructType(
    [
        StructField(
            "timestamp", StringType(), metadata={"comment": "Sender clock as ISO text"}
        ),
        StructField(
            "service", StringType(), metadata={"comment": "Service that sent the event"}
        ),
        StructField(
            "level", StringType(), metadata={"comment": "Severity; errors are ERROR"}
        ),
        StructField(
            "message", StringType(), metadata={"comment": "Free text, maybe many lines"}
        ),
        StructField(
            "response_time_ms", IntegerType(), metadata={"comment": "Latency in ms"}
        ),
        StructField(
            "status_code", IntegerType(), metadata={"comment": "Status of the response"}
        ),
    ]
)
LOG_FIELDS = tuple(LOG_SCHEMA.fieldNames())
LOG_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in LOG_SCHEMA
)

INFO, WARN, ERROR = "INFO", "WARN", "ERROR"
LEVELS = (INFO, WARN, ERROR)

ENVELOPE_COLUMNS = "partition_id bigint, msg_offset bigint, broker_time timestamp"
MESSAGE_SCHEMA = f"{ENVELOPE_COLUMNS}, payload binary"

_DOCUMENT_COLUMNS = (
    "doc_id bigint, index_name string, window_start timestamp, window_end timestamp"
)

# DDL schemas of the input tables in a data directory, keyed by table name.
SCHEMAS = {
    "service_logs": f"log_id bigint, received_at timestamp, {LOG_COLUMNS}",
    "topic_messages": MESSAGE_SCHEMA,
    "lake_lines": "file_name string, line_no bigint, line_text string",
    "error_count_docs": f"{_DOCUMENT_COLUMNS}, service string, error_count int",
    "request_count_docs": f"{_DOCUMENT_COLUMNS}, service string, request_count int",
    "emit_requests": (
        "request_id bigint, requested_at timestamp, service string, action string, burst_count int"
    ),
    "scenarios": (
        "scenario_id bigint, service string, action string, level string, message string, "
        "status_code int, rt_min int, rt_max int"
    ),
    "dashboard_views": (
        "view_id bigint, range_start timestamp, range_end timestamp, interval_seconds int, "
        "services array<string>, min_error_count int"
    ),
    "incidents": "incident_id bigint, service string, started_at timestamp, ended_at timestamp",
}

# Unique key of a broker message, and arrival-order sort keys for messages and stored logs.
MESSAGE_ID = ("partition_id", "msg_offset")
MESSAGE_ORDER = ("broker_time", *MESSAGE_ID)
LOG_ORDER = ("received_at", "log_id")

WINDOW_KEY = ("window_start", "service")

# Monitor defaults, in seconds: window duration, watermark delay and trigger interval.
WINDOW_SECONDS = 10
LATENESS_SECONDS = 20
TRIGGER_SECONDS = 10


def count_schema(measure: str) -> str:
    """Return the DDL schema of a count series whose count column is named ``measure``."""
    return f"window_start timestamp, window_end timestamp, service string, {measure} bigint"
