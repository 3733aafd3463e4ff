"""Small synthetic input tables made up mostly of edge cases.

Timestamps fall on a coarse grid around midnights and batch boundaries, so ties and exact boundary
values are common. Any nullable field may be null, rows are duplicated, and keys are skewed: one hot
key accounts for a third of each table.
"""

import json
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.catalog import ADDRESSES, CUSTOMERS, TOPIC_PREFIX
from rowtide.functions.times import HOUR, MINUTE, epoch_ms, utc
from rowtide.sources.tables import SCHEMAS, table_path
from tests.avro_codec import encode_frame

MICROSECOND = timedelta(microseconds=1)
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "null",
    'q"\\\n\t\x7f',
    "\xe9",
    "e\u0301",
    "\U0001f600",
]
VALUES = {
    "string": TEXTS,
    "long": [1, 1, 2, 3, -(2**63)],
    "int": [7],
    "boolean": [True, False],
}
EMAILS = [
    None,
    "",
    " ",
    "a@x.test",
    " A@X.test ",
    "b@c@Y.test",
    "\xc9@\xc9.test",
    "plain",
    "end@",
]


def record_schema(name: str, **fields) -> dict:
    field_defs = [{"name": field, "type": dtype} for field, dtype in fields.items()]
    return {"type": "record", "name": name, "namespace": "shop", "fields": field_defs}


def envelope_schema(**image_fields: str) -> dict:
    image = record_schema(
        "Value", **{name: ["null", dtype] for name, dtype in image_fields.items()}
    )
    return record_schema(
        "Envelope",
        before=["null", image],
        after=["shop.Value", "null"],
        source=record_schema(
            "Source",
            ts_ms=["null", "long"],
            file=["null", "string"],
            pos=["null", "long"],
        ),
        op="string",
        ts_ms=["null", "long"],
    )


KEY_SCHEMA_ID = 1
REGISTRY = {
    KEY_SCHEMA_ID: record_schema("Key", id="long"),
    2: envelope_schema(
        id="long", first_name="string", last_name="string", email="string"
    ),
    3: envelope_schema(
        id="long", customer_id="long", street="string", zip="int", type="string"
    ),
    4: envelope_schema(zip="string", country="string", city="string", id="long"),
    5: envelope_schema(id="long", viewer_id="long", ads_id="long"),
    2**32
    - 1: envelope_schema(email="string", points="int", opted_in="boolean", id="long"),
}
SCHEMA_IDS = {
    "customers": [2, 2**32 - 1],
    "addresses": [3, 4],
    "impressions": [5],
    "clicks": [5],
    "customers_cdc": [2],
}


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_path(data_dir, name))


def registry_rows() -> list[tuple]:
    rows = [(schema_id, json.dumps(schema)) for schema_id, schema in REGISTRY.items()]
    return rows + rows[:2]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def key(self, keys: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, keys)

    def moment(self) -> datetime:
        day = self.pick(
            [utc(2024, 1, 8), utc(2024, 1, 15), utc(2024, 1, 15, 12), utc(2024, 1, 22)]
        )
        jitter = self.pick([0, 0, 0, 0, 1, -1, 1000, -1000, 60_000_000]) * MICROSECOND
        return day + self.random.randint(-5, 5) * 30 * MINUTE + jitter

    def arrival(self, event_time: datetime) -> datetime:
        delay_hours = self.pick([0, 0, 0, 1, 2, 3, 200, -200])
        return event_time + delay_hours * HOUR + self.pick([0, 0, 1]) * MICROSECOND

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 40
        self.random.shuffle(rows)
        return rows

    def change_log(self, fields: tuple[str, ...]) -> list[tuple]:
        def make_row_image(key: str) -> dict | None:
            values = {
                field: self.pick(TEXTS[: self.pick([1, 2, 11])]) for field in fields
            }
            customer_id = self.maybe(str(self.key(70)))
            email = self.pick([self.pick(EMAILS), *[f"{self.key(900)}@x.test"] * 3])
            return self.maybe(
                values | {"id": key, "customer_id": customer_id, "email": email}
            )

        def make_change(
            key: int, op: str | None, ts: datetime, tx_id: int | None
        ) -> tuple:
            images = make_row_image(str(key)), make_row_image(str(key))
            return (
                str(key),
                op,
                self.maybe(epoch_ms(ts)),
                *images,
                tx_id,
                self.arrival(ts),
            )

        ops = ["c", "r", "u", "u", "u", "d", "x", None]
        rows = [
            make_change(
                self.key(60), self.pick(ops), self.moment(), self.maybe(self.key(200))
            )
            for _ in range(450)
        ]
        for tx_id in range(1000, 1080):
            ts = self.moment()
            rows += [make_change(self.key(9), op, ts, tx_id) for op in "dc"]
        return self.with_copies(
            [(change_id, *row) for change_id, row in enumerate(rows)]
        )

    def transaction_ends(self, *logs: list[tuple]) -> list[tuple]:
        """Generate transaction end records, most of which report the correct change counts."""
        changes = (
            {row[0]: row for row in log if row[2] in [*"crud"] and row[3]}
            for log in logs
        )
        tx_counts = [Counter(row[-2] for row in log.values()) for log in changes]

        def perturb(count: int) -> int:
            return max(0, count + self.pick([0] * 8 + [-1, 1]))

        tx_ids = filter(self.maybe, [*range(1, 220), *range(1000, 1080)])
        rows = [
            (tx, *(perturb(counts[tx]) for counts in tx_counts), self.moment())
            for tx in tx_ids
        ]
        return self.with_copies(rows)

    def ad_event(self, event_id: int, *attributes) -> tuple:
        event_time = self.moment()
        ids = event_id, self.maybe(self.key(16)), self.maybe(self.key(3))
        return *ids, *attributes, self.maybe(event_time), self.arrival(event_time)

    def impressions(self) -> list[tuple]:
        def make_attributes() -> tuple:
            return (
                self.maybe(str(self.key(70))),
                self.pick(TEXTS[:5]),
                self.pick(TEXTS[:3]),
            )

        return self.with_copies(
            [self.ad_event(i, *make_attributes()) for i in range(900)]
        )

    def clicks(self) -> list[tuple]:
        rows = [self.ad_event(click_id) for click_id in range(150)]
        event_time = utc(2024, 1, 15)
        for click_id in range(1000, 1080):
            event_time += self.pick(
                [0 * MINUTE, MINUTE, MINUTE, MINUTE, MINUTE + MICROSECOND]
            )
            rows.append((click_id, 1, 7, event_time, event_time))
        return self.with_copies(rows)

    def message(self, table: str) -> bytes:
        schema_id = self.pick(SCHEMA_IDS[table])

        def make_row_image() -> dict | None:
            fields = REGISTRY[schema_id]["fields"][0]["type"][1]["fields"]
            values = {
                field["name"]: self.pick(VALUES[field["type"][1]]) for field in fields
            }
            values["id"] = self.key(30)
            return self.maybe(
                {name: self.maybe(value) for name, value in values.items()}
            )

        envelope = {
            "before": make_row_image(),
            "after": make_row_image(),
            "source": {
                "ts_ms": self.maybe(epoch_ms(self.moment())),
                "file": self.maybe(f"log.{self.pick([98, 99, 100])}"),
                "pos": self.maybe(self.pick([4, 2**33])),
            },
            "op": self.pick("cruudx"),
            "ts_ms": self.maybe(epoch_ms(self.moment())),
        }
        return encode_frame(schema_id, REGISTRY[schema_id], envelope)

    def damaged(self, frame: bytes) -> bytes | None:
        """Randomly corrupt some frames, covering every way a frame can fail to decode."""
        bad_schema = b"\x00\x80\x00\x00\x00" + frame[5:]
        corrupted = [
            None,
            None,
            None,
            b"",
            frame[:5],
            b"\x01" + frame[1:],
            bad_schema,
            frame[:-1],
        ]
        return self.pick([*corrupted, frame + b"\xff", *[frame] * 25])

    def topic_records(self) -> list[tuple]:
        rows, offsets, messages_by_table = [], {}, {}
        for _ in range(1200):
            table = self.pick(list(SCHEMA_IDS))
            partition = f"{TOPIC_PREFIX}.{table}", self.pick([0, 0, 1])
            offsets[partition] = offsets.get(partition, 2**32) + self.pick(
                [1] * 20 + [2, 500]
            )
            key = encode_frame(
                KEY_SCHEMA_ID, REGISTRY[KEY_SCHEMA_ID], {"id": self.key(30)}
            )
            messages = messages_by_table.setdefault(table, [None])
            resend = self.random.random() < 0.1
            messages.append(
                self.pick(messages) if resend else self.damaged(self.message(table))
            )
            position = *partition, offsets[partition]
            rows.append((*position, self.moment(), self.damaged(key), messages[-1]))
        return [*rows, ("other", 0, 0, self.moment(), None, None)]

    def json_messages(self) -> list[tuple]:
        values = [
            *TEXTS,
            7,
            -7,
            "7",
            2**63,
            True,
            {"b": [1, None], "a": "\xe9"},
            [],
            {},
        ]

        def make_body() -> str | None:
            names = self.random.sample(
                [*CUSTOMERS.fields, "customer_id", "zip", "ID", "new"], 6
            )
            after = {name: self.pick(values) for name in names}
            envelope = {
                "after": self.pick([after] * 8 + [None, 3, [after]]),
                "ts_ms": self.pick(
                    [epoch_ms(self.moment())] * 4 + ["1", None, 1.5, {}]
                ),
                "source": {"file": self.pick(values), "pos": self.pick(values)},
                "op": self.pick(["c", "u", 5, None]),
            }
            text = json.dumps(
                envelope, indent=self.pick([None, 1]), ensure_ascii=self.pick([0, 1])
            )
            malformed = [
                None,
                "",
                "null",
                f"[{text}]",
                text[:-1],
                text + "}",
                text + text,
            ]
            return self.pick([*malformed, *[text] * 20])

        tables = ["customers", "addresses", "vouchers"]
        return self.with_copies(
            [(n, self.pick(tables), make_body(), self.moment()) for n in range(400)]
        )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    gen = EdgeCaseRowGenerator(seed)
    snapshot = [
        (str(key), gen.pick(TEXTS[:2]), None, gen.pick(EMAILS)) for key in range(20, 80)
    ]
    tables = {
        "topic_records": gen.topic_records(),
        "registry_schemas": registry_rows(),
        "json_messages": gen.json_messages(),
        "customer_changes": gen.change_log(CUSTOMERS.fields),
        "address_changes": gen.change_log(ADDRESSES.fields),
        "customer_dump": snapshot,
        "ad_impressions": gen.impressions(),
        "ad_clicks": gen.clicks(),
    }
    logs = tables["customer_changes"], tables["address_changes"]
    tables["transaction_ends"] = gen.transaction_ends(*logs)
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def write_empty_tables(data_dir: Path) -> None:
    for name in SCHEMAS:
        write_table(
            data_dir, name, registry_rows() if name == "registry_schemas" else []
        )
