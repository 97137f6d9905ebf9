"""Convert between raw payloads and typed log events. Supports both batch and streaming DataFrames."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from logtally.functions.columns import once
from logtally.functions.utc import (
    DAY,
    MICROS_PER_SECOND,
    parse_timestamp,
    wire_timestamp,
)
from logtally.schema import LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser copies the raw payload into this column if any part of it fails to parse.
_CORRUPT_RECORD_COLUMN = "_flawed_text"
_CORRUPT_RECORD_JSON_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches string fields that the parser may have re-serialized from a number, array or object.
_RESERIALIZED_VALUE_PATTERN = (
    r"""^(?:-?\d++(?:\.\d++(?:E-?\d++)?)?$|"-?Infinity"$|[\[{])"""
)
# Captures the text before the next number outside a string literal, followed by that number.
_NEXT_NUMBER_PATTERN = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)"""


def decode_utf8(source_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(F.col(source_col).cast("string"))


def decode(df: DataFrame, source_col: str = "payload") -> DataFrame:
    """Parse the JSON in ``source_col`` and add the six log fields and an ``is_object`` flag.

    Malformed input never raises. A numeric field is null unless it holds a 32-bit integer, and all
    six fields are null unless the payload is a single UTF-8 JSON object. Valid payloads are parsed
    once. Corrupt records are re-parsed to distinguish a type mismatch from malformed JSON. Payloads
    with numbers in a string field are also re-parsed, to preserve the original number formatting.
    """
    parsed = df.withColumn("parsed", F.expr(_parsed_sql(source_col)))
    flagged = parsed.withColumn("is_object", F.expr(_is_object_sql()))
    return flagged.withColumns(
        {f.name: F.expr(_field_sql(f, source_col)) for f in LOG_SCHEMA}
    ).drop("parsed")


def build_decode_sql(relation: str, source_col: str) -> str:
    """Build a SQL query that selects the six log fields as ``decode`` does, for use in a persistent view."""
    parsed = f"SELECT {source_col}, {_parsed_sql(source_col)} AS parsed FROM {relation}"
    fields = ", ".join(
        f"{_field_sql(field, source_col)} AS {field.name}" for field in LOG_SCHEMA
    )
    return f"SELECT {fields} FROM (SELECT *, {_is_object_sql()} AS is_object FROM ({parsed}))"


def decode_levels(messages: DataFrame, *levels: str) -> DataFrame:
    """Decode only the messages with the given log levels.

    A matching payload must contain either the literal level or a ``\\u`` escape, so a substring
    prefilter avoids parsing most other payloads.
    """
    text = F.col("payload").cast("string")
    if all(level.isalpha() for level in levels):
        messages = messages.filter(
            reduce(or_, (text.contains(substring) for substring in (*levels, "\\u")))
        )
    return decode(messages).filter(F.col("level").isin(*levels))


def encode(events: DataFrame) -> DataFrame:
    """Serialize the six log fields to ``payload`` as compact JSON, preserving field order and nulls."""
    payload = F.to_json(F.struct(*LOG_FIELDS), {"ignoreNullFields": "false"})
    return events.withColumn("payload", payload)


def to_wire_format(logs: DataFrame) -> DataFrame:
    """Encode stored logs in the producer's wire format, with timestamps normalized to whole UTC seconds."""
    normalized = with_event_time(logs).withColumn(
        "timestamp", wire_timestamp("event_time")
    )
    return encode(normalized.drop("event_time"))


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the producer's ``timestamp``, or null if parsing fails."""
    return logs.withColumn("event_time", once(parse_timestamp("timestamp")))


def timed(logs: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop the rows where it is null."""
    return with_event_time(logs).filter(F.col("event_time").isNotNull())


def is_clock_skewed(tolerance_seconds: int = DAY) -> Column:
    """Check whether ``event_time`` differs from ``received_at`` by more than the tolerance."""
    lag = F.unix_micros("received_at") - F.unix_micros("event_time")
    return F.abs(lag) > tolerance_seconds * MICROS_PER_SECOND


def filter_valid_events(logs: DataFrame) -> DataFrame:
    """Keep logs with a non-null service and an event time within one day of ``received_at``."""
    return timed(filter_named_services(logs)).filter(~is_clock_skewed())


def filter_named_services(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``service``."""
    return df.filter(F.col("service").isNotNull())


def _from_json_sql(json_expr: str, schema_ddl: str) -> str:
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _CORRUPT_RECORD_JSON_OPTIONS.items()
    )
    return f"from_json({json_expr}, '{schema_ddl}', map({options}))"


def _parsed_sql(source_col: str) -> str:
    """Build the JSON parse expression, wrapped in a generator to prevent re-evaluation (see ``once``)."""
    parse_expr = _from_json_sql(
        f"try_validate_utf8(CAST({source_col} AS STRING))",
        f"{LOG_COLUMNS}, {_CORRUPT_RECORD_COLUMN} string",
    )
    return f"explode(array({parse_expr}))"


def _is_object_sql() -> str:
    return f"parsed IS NOT NULL AND {_from_json_sql(f'parsed.{_CORRUPT_RECORD_COLUMN}', f'{_CORRUPT_RECORD_COLUMN} string')}.{_CORRUPT_RECORD_COLUMN} IS NULL"


def _field_sql(field: StructField, source_col: str) -> str:
    value = f"parsed.{field.name}"
    if field.dataType == IntegerType():
        reparsed = f"{_from_json_sql(f'parsed.{_CORRUPT_RECORD_COLUMN}', f'{field.name} variant')}.{field.name}"
        needs_reparse = f"parsed.{_CORRUPT_RECORD_COLUMN} IS NOT NULL"
        exact_value = f"CASE WHEN schema_of_variant({reparsed}) = 'BIGINT' THEN try_variant_get({reparsed}, '$', 'int') END"
    else:
        # Quote and tag numbers so the parser preserves them. The marker is the payload's hash, to avoid collisions.
        marker = f"md5({source_col})"
        tagged_json = f"""regexp_replace(CAST({source_col} AS STRING), r'{_NEXT_NUMBER_PATTERN}', '$1"' || {marker} || '$2"')"""
        reparsed = f"{_from_json_sql(tagged_json, f'{_CORRUPT_RECORD_COLUMN} string, {field.name} string')}.{field.name}"
        needs_reparse = f"{value} RLIKE r'{_RESERIALIZED_VALUE_PATTERN}'"
        exact_value = (
            f"""regexp_replace({reparsed}, '"?' || {marker} || '([^"]*)"?', '$1')"""
        )
    return f"CASE WHEN NOT is_object THEN NULL WHEN {needs_reparse} THEN {exact_value} ELSE {value} END"
