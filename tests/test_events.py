"""Tests for event decoding and encoding. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from logtally.operators.events import decode, decode_levels, encode
from logtally.operators.quality import profile_json_types
from logtally.schema import LOG_FIELDS
from tests import made_up
from tests.comparing import records, rows

VALID_PAYLOADS = {
    b"{}": {},
    b' {"level": "E", "extra": {"level": "X"}, "Service": "a"}\n': {"level": "E"},
    b'{"service":7,"level":true}': {"service": "7", "level": "true"},
    b'{"message":{"a":[1]}}': {"message": '{"a":[1]}'},
    b'{"timestamp":1709510400.123,"service":1.50,"level":1e400}': {
        "timestamp": "1709510400.123",
        "service": "1.50",
        "level": "1e400",
    },
    b'{"x":{"level":2.0},"level":1.0,"level":-0,"service":"1.50"}': {
        "level": "-0",
        "service": "1.50",
    },
    b'{"message":[0.10,"\\"2.50",{"a-1":-1E+2}],"level":"[$1 3.0"}': {
        "message": '[0.10,"\\"2.50",{"a-1":-1E+2}]',
        "level": "[$1 3.0",
    },
    b'{"status_code":"500","response_time_ms":-0,"level":"E"}': {
        "response_time_ms": 0,
        "level": "E",
    },
    b'{"status_code":2147483648,"response_time_ms":1.0,"level":""}': {"level": ""},
    b'{"status_code":1e2,"response_time_ms":{"a":1,"a":2},"level":"E"}': {"level": "E"},
    b'{"service":"a","service":"b","level":"E","level":null}': {"service": "b"},
    b'{"status_code":1,"status_code":"1"}': {},
    b'{"status_code":"x","status_code":2}': {"status_code": 2},
    b'{"_flawed_text":"x","message":"a\\u0000\\ud83d\\ude00"}': {"message": "a\x00😀"},
}
INVALID_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"7",
    b"plain text",
    b'[{"service":"a"}]',
    b'{"service":"a","message":"cut',
    b'{"service":"a","status_code":12',
    b'{"service":"a","message":{"cut":',
    b'{"service":"a","message":"bad \\q escape"}',
    b'{"service":"not UTF-8 \xff"}',
]

optional_text = st.none() | st.text()
optional_number = st.none() | st.integers(-(2**31), 2**31 - 1)
any_event = st.tuples(*[optional_text] * 4, optional_number, optional_number)


def test_invalid_field_does_not_affect_other_fields(spark):
    for row in records(decode(made_up.messages(spark, *VALID_PAYLOADS))):
        assert row["is_object"]
        assert {f: row[f] for f in LOG_FIELDS if row[f] is not None} == VALID_PAYLOADS[
            row["payload"]
        ]


def test_invalid_payloads_decode_to_null_fields(spark):
    decoded_df = decode(made_up.messages(spark, *INVALID_PAYLOADS))
    assert rows(decoded_df.select("is_object", *LOG_FIELDS)) == [
        (False, *[None] * 6)
    ] * len(INVALID_PAYLOADS)


def test_decode_levels_handles_escapes_and_duplicate_keys(spark):
    errors = [
        b'{"level":"ERROR"}',
        b'{"level":"\\u0045RROR"}',
        b'{"level":"INFO","level":"ERROR"}',
    ]
    non_errors = [
        b'{"level":"INFO","message":"ERROR"}',
        b'{"level":"ERROR "}',
        b'{"level":"ERROR"',
        None,
    ]
    matched_df = decode_levels(made_up.messages(spark, *errors, *non_errors), "ERROR")
    assert [row["payload"] for row in records(matched_df)] == errors


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(any_event, min_size=20, max_size=60))
def test_encode_decode_round_trip(spark, fields):
    events = [dict(zip(LOG_FIELDS, values)) for values in fields]
    payloads_df = encode(made_up.logs(spark, *events)).select("log_id", "payload")
    for row, original in zip(records(decode(payloads_df)), events, strict=True):
        assert list(json.loads(row["payload"]).items()) == list(original.items())
        assert {field: row[field] for field in LOG_FIELDS} == original


def test_profile_json_types_uses_literal_syntax_and_last_duplicate_key(spark):
    numbers = (
        b'"huge":' + b"9" * 60 + b',"whole":1.0,"power":1e2,"vast":1e999,"minus":-0'
    )
    strings = (
        b'"digits":"7","word":"true","brace":"{\\"a\\":1}\\\\","":"","s":"Infinity"'
    )
    others = b'"twice":1,"level":null,"nested":{"a":1,"a":2},"twice":[],"flag":false'
    payload = b"{" + b",".join([numbers, strings, others]) + b"}"
    profile = records(
        profile_json_types(made_up.messages(spark, payload, *INVALID_PAYLOADS))
    )
    assert all(
        row["messages"] == 1 and row["declared"] == (row["member"] == "level")
        for row in profile
    )
    assert len(profile) == 14
    assert {row["member"]: row["json_type"] for row in profile} == {
        **dict.fromkeys(["huge", "minus"], "integer"),
        **dict.fromkeys(["whole", "power", "vast"], "float"),
        **dict.fromkeys(["digits", "word", "brace", "", "s"], "string"),
        **{"twice": "array", "level": "null", "nested": "object", "flag": "boolean"},
    }
