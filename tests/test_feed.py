"""Tests for feed message parsing, using synthetic payloads, many of them deliberately malformed."""

from datetime import datetime

import pytest

from fraudloom.operators.feed import parse_messages
from tests.builders import START, make_input_df

VALID_PAYLOAD = '{"transaction_id":"t","user_id":"u","timestamp":"2025-03-09T02:30:00"}'


def payload_with_fields(fields_json: str) -> str:
    return f"{VALID_PAYLOAD[:-1]},{fields_json}}}"


def at(timestamp: str) -> str:
    return VALID_PAYLOAD.replace("2025-03-09T02:30:00", timestamp)


REJECTED_PAYLOADS = {
    None: "empty payload",
    "": "empty payload",
    **dict.fromkeys(
        [
            "  ",
            "heartbeat",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
        ],
        "not one JSON object",
    ),
    **{
        VALID_PAYLOAD + suffix: "not one JSON object"
        for suffix in [
            " x",
            VALID_PAYLOAD,
            f",{VALID_PAYLOAD}",
            "]",
            f",{VALID_PAYLOAD}]",
            "}",
        ]
    },
    f'{VALID_PAYLOAD}],"items":[{VALID_PAYLOAD},{VALID_PAYLOAD}': "not one JSON object",
    payload_with_fields('"amount":NaN'): "not one JSON object",
    payload_with_fields('"city":"bad \\q escape"'): "not one JSON object",
    payload_with_fields('"note":"raw \n line break"'): "not one JSON object",
    payload_with_fields('"city":"short \\u00e","country":"XA"'): "not one JSON object",
    payload_with_fields('"amount":12,50'): "not one JSON object",
    payload_with_fields('"extra":{"cut":'): "not one JSON object",
    "{}": "missing transaction_id",
    **{
        VALID_PAYLOAD.replace('"t"', text): "missing transaction_id"
        for text in ["7", "-1.5e9", "1e999", "true", "[]"]
    },
    VALID_PAYLOAD.replace("transaction_id", "Transaction_Id"): "missing transaction_id",
    VALID_PAYLOAD.replace('"u"', "null"): "missing user_id",
    VALID_PAYLOAD.replace('"u"', '{"id":"u"}'): "missing user_id",
    VALID_PAYLOAD.replace('"2025-03-09T02:30:00"', "1741487400"): "missing timestamp",
    **{
        at(text): "invalid timestamp"
        for text in [
            "pending",
            "2025-03-09",
            "2025-02-29T00:00:00",
            "2025-03-09T24:00:00",
            "2025-03-09T23:59:60",
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00.",
            "2025-03-09T02:30:00.1234567",
            "2025-03-09T02:30:00\\n",
            " 2025-03-09T02:30:00",
            "0000-01-01T00:00:00",
        ]
    },
}

ACCEPTED_PAYLOADS = {
    f" \n{VALID_PAYLOAD}\t": ("transaction_timestamp", START),
    at("2024-02-29 23:59:59.5"): (
        "transaction_timestamp",
        datetime(2024, 2, 29, 23, 59, 59, 500_000),
    ),
    VALID_PAYLOAD.replace('"t"', '"7"'): ("transaction_id", "7"),
    VALID_PAYLOAD.replace('"t"', '"[true]"'): ("transaction_id", "[true]"),
    VALID_PAYLOAD.replace('"t"', '""'): ("transaction_id", ""),
    payload_with_fields('"city":"Z\\u00fcrich \\"Nord\\""'): ("city", 'Zürich "Nord"'),
    payload_with_fields('"city":null'): ("city", None),
    payload_with_fields('"City":"x","terminal":{"city":"y"}'): ("city", None),
    payload_with_fields('"seal":{"any":[1]}'): ("user_id", "u"),
    payload_with_fields('"amount":1,"amount":2'): ("amount", 2.0),
    **{
        payload_with_fields(f'"amount":{text}'): ("amount", value)
        for text, value in {
            "12": 12.0,
            "-0.1": -0.1,
            "1.5e2": 150.0,
            '" -12.50 "': -12.5,
            '"7"': 7.0,
        }.items()
    },
    **{
        payload_with_fields(f'"amount":{text}'): ("amount", None)
        for text in [
            "null",
            "true",
            "[1]",
            "{}",
            "1e999",
            '""',
            '"12,50"',
            '"1e2"',
            '"NaN"',
            '"1d"',
            '"\\t1"',
        ]
    },
}


@pytest.fixture(scope="module")
def parsed(spark):
    payloads = [*REJECTED_PAYLOADS, *ACCEPTED_PAYLOADS]
    messages = [
        {"message_id": index, "received_at": START, "payload": payload}
        for index, payload in enumerate(payloads)
    ]
    return {
        row.payload: row
        for row in parse_messages(
            make_input_df(spark, "feed_messages", messages)
        ).collect()
    }


def test_invalid_payloads_are_rejected_with_reason(parsed):
    assert {
        payload: parsed[payload].reason for payload in REJECTED_PAYLOADS
    } == REJECTED_PAYLOADS


def test_valid_payloads_are_parsed(parsed):
    assert {
        payload: parsed[payload].reason for payload in ACCEPTED_PAYLOADS
    } == dict.fromkeys(ACCEPTED_PAYLOADS)
    assert {
        payload: (column, parsed[payload][column])
        for payload, (column, _) in ACCEPTED_PAYLOADS.items()
    } == ACCEPTED_PAYLOADS
