"""Generate a small dataset rich in edge cases. All data is synthetic, including the malformed payloads.

Timestamps are drawn from a coarse grid and ids from a small pool, so ties, duplicates and boundary values
occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from sluicebox.plans.workspace import (
    ARRIVALS,
    BRONZE,
    GOLD_LOG,
    INPUTS,
    OUTBOX,
    SILVER,
    TOPIC,
)
from tests.support import EPOCH, at, make_silver_row, to_arrow

USERS = [731] * 6 + [1, 2, 3, 4, 5, 0, -1, 2**31 - 1, None]
TYPES = ["view", "click", "purchase"] * 6 + [
    "",
    "View",
    " view",
    "null",
    "aperçu",
    "aperçu",
    'a "b"\\\n',
]
IDS = [f"id-{number}" for number in range(150)] + [
    "",
    " ",
    "ID-1",
    "101",
    "￿",
    "😀",
    "a:0:1",
] * 3
IDS += ["00000000-0000-0000-0000-000000000000"] * 20 + [
    "ABCDEF00-0000-0000-0000-00000000000a\n"
]

NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b'[{"event_id": "x"}]',
    b'"{}"',
    b"7",
    b'{"event_id": "x',
    b"\xff\xfe{}",
]
EDGE_CASE_VALUES = {
    "user_id": ["7", 2**31, 1.5, True, {"id": 1}],
    "event_type": [3, None, False, ["a", 1]],
    "event_id": [101, None],
    "timestamp": [
        None,
        "n/a",
        "2025-03-30",
        -1,
        0,
        253402300799,
        253402300800,
        10**18,
        True,
        1.5,
        "12",
        "-5",
    ],
}

# Batch numbers need not start at zero or be consecutive. The first and fourth batches contain no valid rows.
BATCHES = [-1, 0, 2, 3, 10, 11]
BATCHES_WITHOUT_VALID_ROWS = [-1, 3]


def write_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    bronze_rows = [row for row in messages if row[3] != 3 and rng.random() < 0.8]
    tables = {
        OUTBOX: _generate_outbox(rng),
        TOPIC: [row for row in messages if row[3] != 0 and rng.random() < 0.6],
        BRONZE: bronze_rows + rng.choices(bronze_rows, k=30) + bronze_rows[:1] * 50,
        ARRIVALS: _generate_arrivals(rng),
        SILVER: _generate_silver_rows(rng),
        GOLD_LOG: _generate_gold_log(rng),
    }
    for source, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(to_arrow(rows, source.schema), source.table(data_dir).path)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for source in INPUTS:
        pq.write_table(to_arrow([], source.schema), source.table(data_dir).path)
    return str(data_dir)


def _generate_outbox(rng: random.Random) -> list[tuple]:
    event_times = [at(rng.uniform(0, 60)) for _ in range(30)] + [
        EPOCH - timedelta(seconds=0.5)
    ]
    rows = [
        (rng.choice(USERS), rng.choice([*TYPES, None]), event_time, f"id-{i}")
        for i, event_time in enumerate(event_times)
    ]
    return rows + rows[:5]


def _generate_payload(rng: random.Random) -> bytes | None:
    if rng.random() < 0.08:
        return rng.choice(NON_OBJECT_PAYLOADS)
    event_time = at(10 * rng.randrange(-12, 12), rng.choice([-2, 0, 0, 0]))
    epoch_seconds = int(event_time.timestamp())
    timestamp_variants = [
        event_time.isoformat(),
        f"{event_time:%Y-%m-%dT%H:%M:%S}",
        epoch_seconds * 1000 + 999,
        str(epoch_seconds),
        epoch_seconds + 0.5,
    ]
    fields = {
        "user_id": rng.choice(USERS),
        "event_type": rng.choice(TYPES),
        "timestamp": rng.choice([epoch_seconds] * 8 + timestamp_variants),
        "event_id": rng.choice(IDS),
        **rng.choice(
            [{}] * 5
            + [
                {"device": 5, "amount": 3},
                {"device": "tv", "amount": "3"},
                {"é.a": None},
            ]
        ),
    }
    for name, edge_cases in EDGE_CASE_VALUES.items():
        if rng.random() < 0.08:
            fields[name] = rng.choice(edge_cases)
    included_fields = (
        [item for item in fields.items() if rng.random() > 0.03]
        if rng.random() > 0.01
        else []
    )
    return json.dumps(
        dict(rng.sample(included_fields, len(included_fields))),
        ensure_ascii=rng.random() < 0.5,
    ).encode()


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for topic, partition, offset in [
        ("a", 0, 0),
        ("a", 1, 60),
        ("b", 1, 2**32 - 30),
        ("b", 3, 0),
    ]:
        for _ in range(130):
            offset += rng.choice([1] * 40 + [64, 2**40])
            sent_at = at(rng.randrange(-3, 3), rng.choice([0, 0, 2]))
            key = rng.choice([None, b"", b"731", b"\xff"])
            rows.append(
                (key, _generate_payload(rng), topic, partition, offset, sent_at, 0)
            )
    return rows


def _generate_arrivals(rng: random.Random) -> list[tuple]:
    arrival_ids = iter(rng.sample(range(10**12), 1000))
    rows = []
    for batch_index, batch_no in enumerate(BATCHES):
        received_at = at(20 * batch_index - 60)
        event_times = [
            received_at + timedelta(minutes=5 * rng.randrange(-9, 4)) for _ in range(70)
        ]
        for event_time in [
            *event_times,
            None,
            EPOCH,
            EPOCH - timedelta(hours=1),
            at(days=-1),
        ]:
            event_type = (
                None
                if batch_no in BATCHES_WITHOUT_VALID_ROWS
                else rng.choice([*TYPES, None])
            )
            event_id = rng.choice([*IDS[90:], None])
            rows.append(
                (
                    next(arrival_ids),
                    batch_no,
                    received_at,
                    rng.choice(USERS),
                    event_type,
                    event_time,
                    event_id,
                )
            )
    return rows


def _generate_silver_rows(rng: random.Random) -> list[tuple]:
    day_offsets = [-40, -28, -27, *range(-10, 1), 0, 0, 3]
    event_times = [
        at(10 * rng.randrange(-6, 6), rng.choice(day_offsets)) for _ in range(700)
    ]
    event_times += [
        EPOCH,
        EPOCH - timedelta(seconds=1),
        datetime(2035, 1, 1, tzinfo=UTC),
    ]
    event_date_offsets = [0] * 10 + [-1, 1]
    rows = [
        make_silver_row(
            rng.choice(IDS),
            event_time,
            rng.choice(TYPES),
            rng.choice(USERS),
            rng.choice(event_date_offsets),
        )
        for event_time in event_times
    ]
    return list({row[3:]: row for row in rows}.values())


def _generate_gold_log(rng: random.Random) -> list[tuple]:
    window_starts = [
        at(10 * rng.randrange(-9, 9), rng.choice([-41, -40])) for _ in range(200)
    ]
    return [
        (start, start + timedelta(minutes=10), rng.choice(TYPES), rng.randrange(9))
        for start in window_starts
    ]
