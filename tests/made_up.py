"""Test data generators. All events, names and corrupted payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logtally.schema import LOG_FIELDS, SCHEMAS
from logtally.sources.datasets import table_path
from tests.comparing import utc

START_TIME = utc("2024-03-04T00:00:00")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# The last two service names sort differently by code point than by UTF-16 code unit.
_SERVICES = ["parcel-router"] * 5 + [
    "ledger-api",
    "badge-store",
    "Ledger-API",
    " a",
    "",
    None,
    "ｚ",
    "😀",
]
_LEVELS = ["ERROR"] * 6 + ["WARN"] * 3 + ["INFO"] * 2 + ["error", " ERROR", "", None]
_LATENCIES = [None, -1, 0, 1, 2, 3, 4, 1000, 1000, 1023, 1024, 60_000, 2**31 - 1]
_STATUSES = [None, 0, 99, 100, 200, 200, 404, 500, 500, 599, 600]
_MESSAGES = [
    None,
    "",
    " ",
    "Opened",
    "Opened record {n}",
    "Opened record {n}",
    "Took {n} ms on shard {m} today",
    "Took  {n} ms on shard  {m}",
    "DeadLine passed\n\tat work({n})\n\tat main({m})",
    "Lost link\nNO PEER answered\r\n",
    "no  peer and deadlİne",
    'Café "{n}" \\ 🧾 ٣ 100%_',
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "170830",
    "1708301746",
    "04/03/2024 10:15",
    "2024-02-30T10:00:00",
    "2024-02-20T24:00:00",
    "1969-12-31T23:59:55",
    "1970-01-01T00:00:00",
    "1970-01-01T00:00:06+05:30",
    "2023-03-12T02:30:00",
    "2023-11-05T01:30:00",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b"plain text",
    b"\x8b\xfe",
    b"{}",
    b"[]",
]

# Time boundaries of the ranges, loads and batches used by the predefined queries.
_LOG_TIME_BOUNDARIES = [
    "02-19T00",
    "02-22T00",
    "02-23T12",
    "02-24T00",
    "02-24T12",
    "02-28T12",
    "02-29T00",
]
_LOG_TIME_BOUNDARIES += ["02-29T12", "03-01T00", "03-02T00", "03-04T00"]
_TOPIC_TIME_BOUNDARIES = ["03-04T00", "03-04T12", "03-05T00", "03-05T00", "03-06T00"]
_DOCUMENT_TIME_BOUNDARIES = [
    "01-28T12:10",
    "01-30T00",
    "02-01T00",
    "02-05T00",
    "02-12T00",
    "02-15T00",
    "02-18T00",
]
_DOCUMENT_TIME_BOUNDARIES += ["02-19T00"]

_offsets = count()


def make_event(
    second: float = 0,
    service: str | None = "a",
    level: str | None = "ERROR",
    **overrides,
) -> dict:
    """Build an event with all six log fields, timestamped ``second`` seconds after ``START_TIME``."""
    timestamp = (
        (START_TIME + timedelta(seconds=second)).replace(tzinfo=None).isoformat()
    )
    defaults = {"message": "m", "response_time_ms": 5, "status_code": 500}
    return {
        "timestamp": timestamp,
        "service": service,
        "level": level,
        **defaults,
        **overrides,
    }


def timestamp_at(second: float) -> datetime:
    """Return ``START_TIME`` plus ``second`` seconds as a naive datetime, to match query results."""
    return (START_TIME + timedelta(seconds=second)).replace(tzinfo=None)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def logs(spark: SparkSession, *events: dict) -> DataFrame:
    """Create a ``service_logs`` DataFrame, defaulting to sequential IDs and a ``received_at`` of ``START_TIME``."""
    rows = [
        {"log_id": n, "received_at": START_TIME, **fields}
        for n, fields in enumerate(events)
    ]
    return make_dataframe(spark, "service_logs", rows)


def messages(
    spark: SparkSession, *payloads: dict | bytes | None, arrival: float = 0
) -> DataFrame:
    """Create topic messages with globally unique offsets and a broker time ``arrival`` seconds after ``START_TIME``."""
    rows = [
        {
            "partition_id": 0,
            "msg_offset": next(_offsets),
            "broker_time": START_TIME + timedelta(seconds=arrival),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for payload in payloads
    ]
    return make_dataframe(spark, "topic_messages", rows).coalesce(1)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of three Parquet files. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        table_dir = Path(table_path(str(output_dir), name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                _to_arrow_table(name, tables.get(name, [])[part::3]),
                table_dir / f"{part}.parquet",
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, with timestamps clustered around the queries' time boundaries."""
    rng = random.Random(seed)
    topic_messages = _generate_topic_messages(rng)
    return {
        "service_logs": _generate_logs(rng),
        "topic_messages": topic_messages,
        "lake_lines": _generate_lake_rows(rng, topic_messages),
        "error_count_docs": _documents(rng, "error"),
        "request_count_docs": _documents(rng, "request"),
        "emit_requests": _generate_requests(rng),
        "scenarios": _generate_scenarios(rng),
        "dashboard_views": _generate_views(rng),
        "incidents": _generate_incidents(rng),
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def _sample_time_near_boundary(
    rng: random.Random, boundaries: list[str], step: int = 1
) -> datetime:
    max_steps = rng.choice([4, 40, 40, 150, 150, 2000])
    return utc(f"2024-{rng.choice(boundaries)}") + timedelta(
        seconds=step * rng.randint(-max_steps, max_steps)
    )


def _generate_timestamp_string(rng: random.Random, arrival: datetime) -> str | None:
    event_time = arrival - timedelta(
        seconds=rng.choice([0] * 8 + [-3, 10, 20, 30, 300, 86_400, 86_401])
    )
    naive_time = event_time.replace(tzinfo=None)
    variants = [
        naive_time.isoformat(" "),
        f"  {naive_time.isoformat()} ",
        f"{naive_time.isoformat()}Z",
        f"{naive_time.isoformat()}.000001",
        f"{naive_time.isoformat()}.999Z",
        event_time.astimezone(timezone(timedelta(hours=-5, minutes=-30))).isoformat(),
        naive_time.date().isoformat(),
        rng.choice(_INVALID_TIMESTAMPS),
        rng.choice(_INVALID_TIMESTAMPS),
    ]
    return naive_time.isoformat() if rng.random() < 0.7 else rng.choice(variants)


def _generate_event(rng: random.Random, arrival: datetime) -> dict:
    template = rng.choice(_MESSAGES)
    return {
        "timestamp": _generate_timestamp_string(rng, arrival),
        "service": rng.choice(_SERVICES),
        "level": rng.choice(_LEVELS),
        "message": template
        and template.format(n=rng.randrange(400), m=rng.randrange(400)),
        "response_time_ms": rng.choice([*_LATENCIES, rng.randrange(9000)]),
        "status_code": rng.choice(_STATUSES),
    }


def _generate_logs(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(3000):
        arrival = _sample_time_near_boundary(rng, _LOG_TIME_BOUNDARIES)
        copies = rng.choice([1] * 12 + [2, 2, 10, 11, 12, 31])
        rows += [{"received_at": arrival, **_generate_event(rng, arrival)}] * copies
    # Simulate data skew: a third of all rows share the same message, service and timestamp.
    hot_key_event = make_event(
        -86_400 * 4, "parcel-router", message="Took 1 ms on shard 2 today"
    )
    rows += [{"received_at": utc(hot_key_event["timestamp"]), **hot_key_event}] * (
        len(rows) // 2
    )
    return [{"log_id": 7 * n - 500, **row} for n, row in enumerate(rows)]


def _generate_payload(rng: random.Random, arrival: datetime) -> bytes | None:
    fields = _generate_event(rng, arrival)
    if rng.random() < 0.2:
        unexpected_value = rng.choice(
            ["500", 1.5, 2**31, True, 7, [1], {"level": "ERROR"}]
        )
        fields[rng.choice([*LOG_FIELDS, "Level", "extra", ""])] = unexpected_value
    if rng.random() < 0.05:
        del fields[rng.choice(LOG_FIELDS)]
    payload = json.dumps(
        fields, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
    ).encode()
    edge_case_payloads = [
        payload[: rng.randrange(1, len(payload))],
        b"[" + payload + b"," + payload + b"]",
        payload.replace(b"ERROR", b"\\u0045RROR"),
        b" " + payload.replace(b'"service"', b'\n"service"'),
        rng.choice(_MALFORMED_PAYLOADS),
    ]
    return payload if rng.random() < 0.85 else rng.choice(edge_case_payloads)


def _generate_topic_messages(rng: random.Random) -> list[dict]:
    rows, offsets = [], [0, 2**20 - 40, 2**40]
    for _ in range(1500):
        arrival = _sample_time_near_boundary(rng, _TOPIC_TIME_BOUNDARIES)
        payload = _generate_payload(rng, arrival)
        for _ in range(rng.choice([1] * 25 + [2, 3, 10, 11, 31])):
            partition = rng.randrange(len(offsets))
            offsets[partition] += rng.choice([1] * 200 + [2, 5, 2**20, 2**22])
            ids = {"partition_id": partition, "msg_offset": offsets[partition]}
            rows += [{**ids, "broker_time": arrival, "payload": payload}] * rng.choice(
                [1] * 9 + [3]
            )
    rng.shuffle(rows)
    return rows


def _generate_lake_rows(rng: random.Random, topic_messages: list[dict]) -> list[dict]:
    texts = [
        (row["payload"] or b"\t").decode(errors="replace").replace("\n", " ")
        for row in topic_messages
    ]
    sampled_texts = [
        text for text in texts for _ in range(rng.choice([0, 0, 1, 1, 1, 2]))
    ]
    return [
        {"file_name": f"{n % 9}.json", "line_no": n, "line_text": text}
        for n, text in enumerate(sampled_texts)
    ]


def _documents(rng: random.Random, metric: str) -> list[dict]:
    indices = [
        f"{metric}-counts",
        f"{metric}-counts-site1",
        f"{metric}-counts/ %=*",
        f"old-{metric}-counts",
        "",
    ]
    rows = []
    for doc_id in rng.sample(range(10**6), 4000):
        start = _sample_time_near_boundary(rng, _DOCUMENT_TIME_BOUNDARIES, step=10)
        rows.append(
            {
                "doc_id": doc_id,
                "index_name": rng.choice([*indices, indices[0], indices[0].upper()]),
                "window_start": start,
                "window_end": start + timedelta(seconds=10),
                "service": rng.choice(_SERVICES),
                f"{metric}_count": rng.choice(
                    [0, 1, 2, 3, 10, 11, 30, 31, 80, 2000, 2**31 - 1]
                ),
            }
        )
    return rows


def _generate_scenarios(rng: random.Random) -> list[dict]:
    message_prefixes = {
        "open": "Opened",
        "record": "Opened record 1",
        "took": "Took",
        "": "Café",
        " ": "Dead",
    }
    pairs = [
        (service, action)
        for service in ("parcel-router", "ledger-api", "", "😀")
        for action in message_prefixes
    ]
    rows = []
    for scenario_id, (service, action) in zip(
        rng.sample(range(-50, 50), len(pairs)), pairs
    ):
        rt_min, rt_max = rng.choice([(0, 2**31 - 1), (4, 4), (1, 1000), (1, 4)])
        rows.append(
            {
                "scenario_id": scenario_id,
                "service": service,
                "action": action,
                "level": rng.choice(["INFO", "WARN", "ERROR", "DEBUG"]),
                "message": message_prefixes[action],
                "status_code": rng.choice([200, 500]),
                "rt_min": rt_min,
                "rt_max": rt_max,
            }
        )
    return rng.sample(rows, len(rows) - 3)


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(
                [START_TIME, datetime(2023, 3, 12, 2, 30, 0, 999_999, UTC)]
            ),
            "service": rng.choice(_SERVICES),
            "action": rng.choice(
                [None, "", " ", "open", "Open", "record", "took", "fly"]
            ),
            "burst_count": rng.choice(
                [None, -5, 0, 1, 2, 2, 7, 7, 50, 1000, 1001, 2**31 - 1]
            ),
        }
        for request_id in range(150)
    ]


def _generate_views(rng: random.Random) -> list[dict]:
    spans = [
        -10,
        0,
        500,
        500.000001,
        501,
        3000,
        86_400 * 9,
        604_800 * 50,
        604_800 * 50 + 1,
    ]
    rows = []
    for view_id in range(40):
        start = _sample_time_near_boundary(rng, _DOCUMENT_TIME_BOUNDARIES, step=10)
        rows.append(
            {
                "view_id": view_id,
                "range_start": start,
                "range_end": start + timedelta(seconds=rng.choice(spans)),
                "interval_seconds": rng.choice(
                    [None, None, 0, -60, 7, 3600, 2**31 - 1]
                ),
                "services": rng.choice(
                    [None, None, [], [None], rng.choices(_SERVICES, k=6)]
                ),
                "min_error_count": rng.choice([None, 0, 11]),
            }
        )
    return rows


def _generate_incidents(rng: random.Random) -> list[dict]:
    rows = []
    for incident_id in range(80):
        start = _sample_time_near_boundary(
            rng, _LOG_TIME_BOUNDARIES, step=rng.choice([1, 30])
        )
        duration = timedelta(
            seconds=rng.choice([-30, 0, 0.5, 30, 60, 60, 200, 86_400 * 2])
        )
        rows.append(
            {
                "incident_id": incident_id,
                "service": rng.choice([*_SERVICES, "unknown"]),
                "started_at": start,
                "ended_at": None if rng.random() < 0.05 else start + duration,
            }
        )
    return rows
