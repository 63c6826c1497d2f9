"""Synthetic test dataset with deliberately corrupted records.

Every log has a hot key with about a third of the rows, tied and out-of-order timestamps, and keys
that can span partitions. In logs with duplicates, one record makes up a third of the rows.
"""

import json
import random
from datetime import datetime

from logfold.plans.events.batch import EVENTS_SCHEMA
from logfold.plans.upkeep.archive import ARCHIVE_SCHEMA
from logfold.sources.envelope import NUMBER_LOG_SCHEMA, TEXT_LOG_SCHEMA
from tests.support import DAY, append_parquet_file, long_bytes, record

ABSENT = object()
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "17",
    "plain",
    '[{"amount":1}]',
    '{"amount":1',
    "{'order':1}",
    "{}}",
]

# Times around the queries' snapshot time, a week boundary, and the end of the training period.
BOUNDARY_SECONDS = [
    day * DAY + second
    for day in (15, 17, 23)
    for second in (-7200, -0.001, 0, 0.001, 7200)
]

TEXT_LINES = [
    "a a a",
    "",
    " ",
    "!!!",
    " A b,\nb",
    "Don't stop.",
    "café_1 über",
    "İt 屴永 x",
    "b a",
    None,
]
VALID_TIMESTAMPS = [
    *(
        "2024-03-01T00:00:02Z",
        "2024-03-01T00:59:59.999999Z",
        "2024-03-02T05:30:00.5+05:30",
    ),
    *("2024-03-10T02:30:00Z", "1969-12-31T23:59:59.0015Z", "1970-01-01T00:00:00Z"),
]
INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-03-01T00:00:00",
    1711714808000,
    None,
    ABSENT,
]
AMOUNTS = [
    *range(-30, 99, 7),
    3_000_000_000,
    -12.9,
    "12.9",
    "n/a",
    True,
    None,
    [4],
    ABSENT,
]


class _LogGenerator:
    def __init__(self, seed):
        self.chance = random.Random(seed)

    def pick(self, options):
        """Return the first option with probability 1/3, otherwise sample uniformly from all."""
        return (
            options[0] if self.chance.random() < 1 / 3 else self.chance.choice(options)
        )

    def payload(self, **field_options):
        if self.chance.random() < 0.2:
            return self.chance.choice([None, self.chance.choice(NON_OBJECT_PAYLOADS)])
        sampled_fields = [
            (name, self.pick(values)) for name, values in field_options.items()
        ]
        self.chance.shuffle(sampled_fields)
        fields = {name: value for name, value in sampled_fields if value is not ABSENT}
        return json.dumps(fields, ensure_ascii=self.chance.random() < 0.5)

    def log(self, keys, make_value, partitions=1, copies=False, size=180):
        offsets, rows = [2**33 - 70] * partitions, []
        for _ in range(size):
            partition = self.chance.randrange(partitions)
            offsets[partition] += self.chance.choice([1, 1, 1, 3])
            seconds = self.chance.choice(BOUNDARY_SECONDS)
            rows.append(
                record(
                    offsets[partition],
                    self.pick(keys),
                    make_value(),
                    seconds,
                    partition,
                )
            )
        if copies:
            rows += rows[:10] + rows[20:21] * (size // 2)
        self.chance.shuffle(rows)
        return rows


def write_messy_dataset(output_dir, seed=5):
    """Write each table as two Parquet files and return the output directory."""
    generator = _LogGenerator(seed)
    pick = generator.pick
    make_payload = generator.payload
    make_log = generator.log
    names = ["hot", "", "Hot", "hot ", "é", None, *(f"k{n}" for n in range(14))]
    ids = [1, "1", "01", " 1", "", None, ABSENT, *range(2, 22)]
    texts = [
        "Oak",
        "oak",
        'a "b" \\ \n',
        "é",
        7,
        None,
        ABSENT,
        *(f"t{n}" for n in range(25)),
    ]

    def make_colour_choice():
        colour = pick(
            [",red", ",GREEN", ",blue", ",Blue,x", ",green", ", red", ",teal", ",", ""]
        )
        user = pick(names)
        return None if user is None else user + colour

    def make_encoded_amount():
        amount = generator.chance.choice([0, 2**34, -(2**35), *range(-2000, 2500, 100)])
        return generator.chance.choice(
            [long_bytes(amount)] * 15 + [b"", b"\0" * 4, None]
        )

    raw_keys = [b"hot", b"", b"\xff", b"k", None]
    raw_values = [
        b'{"a":1}',
        b'{"a":12}',
        long_bytes(-5),
        "é".encode(),
        b"\xc3",
        b"",
        b"[]",
        None,
    ]
    tables = {
        "text_lines": make_log([None, "feed"], lambda: pick(TEXT_LINES), 2),
        "colour_choices": make_log([None, "ignored"], make_colour_choice),
        "bank_transactions": make_log(
            names,
            lambda: make_payload(
                name=names,
                amount=AMOUNTS,
                time=VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS,
            ),
            size=400,
        ),
        "customer_records": make_log(
            names,
            lambda: make_payload(
                customer_id=ids, customer_name=[*texts, ["x", 1]], address_id=ids
            ),
            partitions=4,
        ),
        "address_updates": make_log(
            ["1", "01", "", None, *map(str, range(2, 18))],
            lambda: make_payload(address_id=ids, address_name=texts),
            partitions=4,
            copies=True,
        ),
        "order_records": make_log(
            names, lambda: make_payload(order=[*texts, {"z": 1, "a": [2]}]), 3
        ),
        "market_updates": make_log(
            names[:-2],
            lambda: make_payload(
                manufacturer_text=texts, model_text=texts, submodel_text=texts
            ),
            partitions=2,
        ),
        "user_purchases": make_log(
            names,
            lambda: make_payload(purchase_id=texts, market_key=names, amount=AMOUNTS),
            partitions=3,
            copies=True,
        ),
        "user_updates": make_log(
            names[:-2],
            lambda: make_payload(name=texts, city=texts, tier=texts),
            2,
            copies=True,
        ),
        "account_amounts": make_log(names, make_encoded_amount),
        "topic_archive": [
            (topic, *row)
            for topic in ("notes", "amounts", "transactions", "Notes")
            for row in make_log(
                raw_keys, lambda: pick(raw_values), 2, copies=True, size=60
            )
        ],
        "documents": [(pick(TEXT_LINES),) for _ in range(40)],
        "events": [
            (
                pick(range(50)),
                pick(
                    [
                        datetime(2024, 3, 10, 2, 30),
                        datetime(2024, 1, 1, 0, 0, 0, 123999),
                        None,
                    ]
                ),
                pick([7, -3, None]),
                pick(["purchase", "SignUp", " purchase", "é", "", None]),
                pick([12.9, -12.9, 1e30, float("nan"), float("-inf"), None]),
                pick(
                    [
                        '{"k": 7}',
                        '{"k": {"b": 1}}',
                        '{"k": null}',
                        '{"K": 1}',
                        "{'k': 1}",
                        None,
                    ]
                ),
            )
            for _ in range(120)
        ],
    }
    schemas = {
        "account_amounts": NUMBER_LOG_SCHEMA,
        "topic_archive": ARCHIVE_SCHEMA,
        "documents": "text string",
        "events": EVENTS_SCHEMA.replace("timestamp_ltz", "timestamp_ntz"),
    }
    for name, rows in tables.items():
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(
                output_dir / f"{name}.parquet",
                file_rows,
                schemas.get(name, TEXT_LOG_SCHEMA),
            )
    return output_dir
