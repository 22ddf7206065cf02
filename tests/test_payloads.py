"""Tests for payload parsing. All malformed payloads here are synthetic."""

import json
import random
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from sluicebox.maintenance.silver import recoverable_events
from sluicebox.model import EVENT_SCHEMA, MESSAGE_SCHEMA
from sluicebox.monitoring.payloads import field_sets, field_types_by_day
from sluicebox.operators.parsing import parse_messages
from sluicebox.operators.quality import check_schema, with_rejection_reason
from tests.support import (
    EPOCH,
    at,
    make_df,
    make_message,
    make_payload,
    collect_multiset,
    arrow_to_tuples,
)

USER_ID_CASES = {
    "7": 7,
    "-0": 0,
    "-2147483648": -(2**31),
    "2147483648": None,
    '"7"': None,
    "7.0": None,
    "7e0": None,
    "true": None,
    "[7]": None,
    '{"id": 7, "id": 8}': None,
    '7, "user_id": 8': 8,
    '7, "user_id": "8"': None,
    '7, "user_id": null': None,
    '7, "user_\\u0069d": 9': 9,
    '7, "User_id": 8': 7,
}

STRING_CASES = {
    '""': "",
    '" a "': " a ",
    '"null"': "null",
    "null": None,
    '"a\\" \\u0022 \\\\"': 'a" " \\',
    '"\\ud83d\\ude00é"': "😀é",
    "101": "101",
    "1" * 50: "1" * 50,
    "1.0": "1.0",
    "1743234502.625": "1743234502.625",
    "12345678901234567.5": "12345678901234567.5",
    "0.0001": "0.0001",
    "1e400": "1e400",
    '[12345678.5, "1.0", {"2": -0}]': '[12345678.5,"1.0",{"2":-0}]',
    f'"a", "unknown": {"7" * 1200}': "a",
    '"1.5E7"': "1.5E7",
    "false": "false",
    '{"b": " \\" ", "a": [1, null]}': '{"b":" \\" ","a":[1,null]}',
}

TIMESTAMP_CASES = {
    "0": EPOCH,
    "-1": None,
    "1743292800": at(),
    "253402300799": datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    "253402300800": None,
    "1743292800000": None,
    "9" * 30: None,
    "1743292800.0": None,
    '"1743292800"': None,
    '"2025-03-30T00:00:00Z"': at(),
    '"2025-03-30T00:00:00"': at(),
    '"2025-03-30T00:00Z"': at(),
    '"20250330T053000+0530"': at(),
    '"2025-03-29T17:00:00.25-07:00"': at() + timedelta(seconds=0.25),
    '"1970-01-01T00:00:00+01:00"': None,
    '"2025-02-30T00:00:00Z"': None,
    '"2025-03-30"': None,
    '"2025"': None,
    '"2025-03-30T00:00:00Z\\n"': None,
    '"now"': None,
}

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b'"{}"',
    b'[{"event_id": "a"}]',
    b'{"event_id": "a"',
    b'{"event_id": "a",}',
    b"{'event_id': 'a'}",
    b'{"event_id": "a", "x": NaN}',
    b'{"event_id": "a", "x": 01.5}',
    b'{"event_id": "a", "x": 1.}',
    b'{"event_id": "a", "x": 1.5, 2: 3}',
    b'{"event_id": "a"} and more',
    b'{"event_id": "a"}{"event_id": "b"}',
    b'{"event_id": "a"},{"event_id": "b"}',
    b'{"event_id": "a"},{"end":""}]}',
    b'{"event_id": "a", "event_type": "cut\n}',
    b'{"event_type": "\\q, "event_id": "a"}',
    b'{"event_id": "a", "x": "\xff"}',
    b'\xef\xbb\xbf{"event_id": "a"}',
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def in_order(df, *columns):
    return arrow_to_tuples(df.orderBy("offset").select(*columns).toArrow())


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        ("user_id", USER_ID_CASES),
        ("event_id", STRING_CASES),
        ("timestamp", TIMESTAMP_CASES),
    ],
)
def test_parses_field_by_json_type_without_affecting_other_fields(
    spark, far_time_zone, field, cases
):
    messages_df = make_messages_df(
        spark,
        [
            f'{{"{field}": {raw_json}, "event_type": "view"}}'.encode()
            for raw_json in cases
        ],
    )
    actual = dict(
        zip(cases, in_order(parse_messages(messages_df), field, "event_type"))
    )
    assert actual == {raw_json: (value, "view") for raw_json, value in cases.items()}


def test_rejects_payloads_that_are_not_a_single_valid_json_object(spark):
    actual = in_order(
        with_rejection_reason(make_messages_df(spark, MALFORMED_PAYLOADS)),
        "reason",
        *EVENT_SCHEMA.names,
    )
    assert dict(zip(MALFORMED_PAYLOADS, actual)) == dict.fromkeys(
        MALFORMED_PAYLOADS, ("malformed_json", None, None, None, None)
    )


def test_parser_matches_stdlib_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_payloads = [
        make_payload("a b", at()),
        make_payload('q"\\', at(), "é", screen={"w": [1, "x"]}),
    ]
    valid_payloads.append(make_payload("", at(), amount=-1.05e-7))

    def make_fuzzed_payload() -> bytes:
        payload = bytearray(rng.choice(valid_payloads))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(payload) + 1)
            payload[index : index + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ \n0u\xc3', k=rng.randint(0, 2)
            )
        return bytes(payload)

    def parse_with_stdlib(payload: bytes) -> tuple:
        try:
            fields = json.loads(payload.decode())
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            return (True, None, None)
        user_id = fields.get("user_id")
        event_id = fields.get("event_id")
        return (
            False,
            user_id if type(user_id) is int else None,
            str(event_id) if type(event_id) is int else event_id,
        )

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    parsed_df = parse_messages(make_messages_df(spark, payloads))
    actual = in_order(parsed_df, parsed_df.tokens.isNull(), "user_id", "event_id")
    assert [
        payload
        for payload, row in zip(payloads, actual)
        if row != parse_with_stdlib(payload)
    ] == []


def test_large_escaped_string_is_parsed_in_full_and_rejected_quickly_when_truncated(
    spark,
):
    large_string = 'say "a"\n' * 100_000
    payload = make_payload(large_string, at())
    start_time = time.monotonic()
    assert in_order(
        parse_messages(make_messages_df(spark, [payload, payload[:-10]])), "event_id"
    ) == [(large_string,), (None,)]
    assert time.monotonic() - start_time < 60


def test_rejection_reason_is_first_failed_check(spark):
    reasons = {
        b"{}": "missing_event_id",
        b'{"event_id": "", "event_type": null, "timestamp": "n/a"}': "missing_event_type",
        b'{"event_id": "", "event_type": "", "timestamp": null}': "missing_timestamp",
        b'{"event_id": "", "event_type": "", "timestamp": ""}': "bad_timestamp",
        b'{"event_id": 1, "event_type": "", "timestamp": 0, "user_id": "x"}': None,
    }
    assert in_order(
        with_rejection_reason(make_messages_df(spark, reasons)), "reason"
    ) == [(r,) for r in reasons.values()]


def test_schema_check_is_stricter_than_parsing(spark):
    checked_df = check_schema(
        make_messages_df(spark, [make_payload(101, at(), user_id=None)])
    )
    assert tuple(checked_df.first())[3:] == ("missing", "ok", "ok", "mistyped", False)


def test_parses_boolean_decimal_array_and_struct_fields(spark):
    schema = DataType.fromDDL(
        "beta boolean, price decimal(6, 2), tags array<string>, screen struct<w: int>"
    )
    payloads = [
        b'{"beta": true, "price": 1.5, "tags": ["a b"], "screen": {"w": 640}}',
        b'{"beta": "true", "price": "1.5", "tags": "[]", "screen": [{"w": 640}]}',
    ]
    assert in_order(
        parse_messages(make_messages_df(spark, payloads), schema), *schema.names
    ) == [
        (True, Decimal("1.50"), ["a b"], {"w": 640}),
        (None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("fields", "error"), [("offset bigint", ValueError), ("blob binary", TypeError)]
)
def test_rejects_unsupported_schema_fields(spark, fields, error):
    with pytest.raises(error):
        parse_messages(make_messages_df(spark, []), DataType.fromDDL(fields))


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    messages_df = make_messages_df(
        spark, [b'{"b": 1, "a": {"x": 1, "x": 2}, "b": "1", "": null, "end": false}']
    )
    assert collect_multiset(field_sets(messages_df), "field_names") == Counter(
        [(",a,b,end",)]
    )
    assert collect_multiset(
        field_types_by_day(messages_df), "field_name", "json_type", "row_count"
    ) == Counter(
        [("a", "object", 1), ("b", "string", 1), ("", "null", 1), ("end", "boolean", 1)]
    )


def test_recovers_misencoded_timestamps_only_when_no_valid_message_exists(spark):
    raw_timestamps = {
        "millis": "1743292800999",
        "fraction": "1743292800.9",
        "almost the next second": "1743292800.999999999",
        "exponent": "0.17432928009e10",
        "quoted": '"001743292800"',
        "negative": "-1.5",
        "enormous": "1e99999999999",
        "quoted fraction": '"1743292800.9"',
        "micros": "1743292800000000",
        "mended": "1743292800999",
    }
    template = '{{"event_id": "{}", "event_type": "", "timestamp": {}}}'
    payloads = [template.format(*item).encode() for item in raw_timestamps.items()]
    recovered_df = recoverable_events(
        make_messages_df(spark, [*payloads, make_payload("mended", at())])
    )
    assert collect_multiset(recovered_df, "event_id", "timestamp") == Counter(
        (event_id, at()) for event_id in list(raw_timestamps)[:5]
    )
