"""Test payload decoding against Python's JSON parser. The corrupt payloads are synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.rows import (
    create_df,
    message,
    movement_event,
    records,
    sale_event,
    collect_sorted,
)
from tillflow.feeds.decode import decode
from tillflow.monitoring.profiles import profile_payload_fields
from tillflow.schemas import BIGINT, DOUBLE, FEEDS, INT, MESSAGE, SALES, TEXT

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    " \n{ }\t",
    '[{"price": 1}]',
    '{"price": 1} trailing',
    '{"price": 1}{"price": 2}',
    '{"price": 1},{"price": 2}',
    '{"price": 1}]}',
    '{"price": 1},null],"closed":true}',
    '{"price": 1},null],"x":[1',
    '{"price": 1},{}],"x":[1',
    '],"body":[{"price": 1}',
    '{"price": 1},{"x":[1',
    '{"price": 1,}',
    "{'price': 1}",
    "{price: 1}",
    '{"price": NaN}',
    '{"price": 01}',
    '{"price": "NaN", "total": "-Infinity", "discount": "Infinity"}',
    '{"price": "nan"}',
    '{"price": "+INF"}',
    '{"price": "12.5"}',
    '{"price": ""}',
    '{"price": true}',
    '{"price": [1]}',
    '{"price": 1e2, "total": 123456789012345678901234567890}',
    '{"price": "NaN", "total": 0.1234567890123456789, "quantity": null}',
    '{"Price": "x", "meta": {"price": "x"}, "error": "x"}',
    '{"pr\\u0069ce": 3, "category": "\\u0427\\u0430\\u0439\\n\\"\\\\"}',
    '{"price": 1, "price": 2}',
    '{"price": 1, "price": null}',
    '{"quantity": "x", "quantity": 2}',
    '{"quantity": 2, "quantity": "x"}',
    '{"quantity": 2.0}',
    '{"quantity": 2e0}',
    '{"quantity": "2"}',
    '{"quantity": -5}',
    '{"quantity": 2147483648}',
    '{"product_id": 9223372036854775807}',
    '{"product_id": 9223372036854775808}',
    '{"event_id": 17, "category": {"a": [1, true, null]}, "event_time": false}',
    '{"category": "raw\ttab"}',
]

_INTEGER_RANGES = {BIGINT: range(2**63), INT: range(-(2**31), 2**31)}
_JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_decode(payload, feed):
    if (event := parse_json_object(payload)) is None:
        return None
    fields = {}
    for name, field_type in feed.fields.items():
        value = event.get(name)
        is_double = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        if value is None or (field_type, type(value)) == (TEXT, str):
            fields[name] = value
        elif field_type == TEXT:
            fields[name] = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        elif field_type == DOUBLE and is_double:
            fields[name] = float(value)
        elif (
            field_type in _INTEGER_RANGES
            and type(value) is int
            and value in _INTEGER_RANGES[field_type]
        ):
            fields[name] = value
        else:
            return None
    return fields


@pytest.fixture(scope="module")
def payloads():
    rng, fuzzed = random.Random(3), []
    for _ in range(3000):
        text = json.dumps(
            rng.choice([sale_event, movement_event])(), ensure_ascii=False
        )
        pos = rng.randrange(len(text) + 1)
        fuzzed.append(
            text[:pos] + rng.choice('{}[]",:-.e0 \\') + text[pos + rng.randrange(2) :]
        )
    return EDGE_CASE_PAYLOADS + fuzzed


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return create_df(
        spark, MESSAGE, [message(text, message_id=i) for i, text in enumerate(payloads)]
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_decode_matches_reference_parser(feed, payloads, messages):
    rows_by_id = {row.pop("message_id"): row for row in records(decode(messages, feed))}
    mismatches = {
        payload: rows_by_id.get(message_id)
        for message_id, payload in enumerate(payloads)
        if repr(rows_by_id.get(message_id)) != repr(reference_decode(payload, feed))
    }
    assert not mismatches


def test_field_profile_matches_reference_parser(payloads, messages):
    expected = Counter(
        (name, _JSON_TYPES.get(type(value), "number"))
        for payload in payloads
        for name, value in (parse_json_object(payload) or {}).items()
    )
    profile = collect_sorted(
        profile_payload_fields(messages, SALES), "field_name", "json_type", "messages"
    )
    assert {(name, json_type): count for name, json_type, count in profile} == expected
