"""Decode archived topics one record at a time, without Spark."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq

from rowtide.catalog import TOPIC_PREFIX
from rowtide.functions.times import MILLISECOND, utc
from rowtide.sources.tables import table_path
from tests.avro_codec import read_frame


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else str(value).lower()


@dataclass(frozen=True)
class Record:
    topic: str
    partition_no: int
    offset_no: int
    broker_ts: datetime
    msg_key: bytes | None
    msg_value: bytes | None
    reason: str | None
    datum: dict | None

    def get(self, *path: str):
        value = self.datum
        for name in path:
            value = (value or {}).get(name)
        return value

    @property
    def position(self) -> tuple[str, int, int]:
        return self.topic, self.partition_no, self.offset_no

    @property
    def schema_id(self) -> int | None:
        return self.msg_value and int.from_bytes(self.msg_value[1:5])

    @property
    def ts(self) -> datetime | None:
        ts_ms = self.get("ts_ms")
        return None if ts_ms is None else utc(1970, 1, 1) + ts_ms * MILLISECOND

    def values(self, fields, keyed: bool = False) -> list[str | None]:
        image = "before" if keyed and self.get("op") == "d" else "after"
        return [as_text(self.get(image, field)) for field in fields]

    def flat(self, fields, keyed: bool = False) -> tuple:
        return self.get("op"), *self.values(fields, keyed), self.ts


def load_registry(data_dir: str) -> dict[int, str]:
    entries = pq.read_table(table_path(data_dir, "registry_schemas")).to_pylist()
    return {entry["schema_id"]: entry["schema_json"] for entry in entries}


@cache
def records_of(data_dir: str) -> list[Record]:
    """Return all records, sorted by topic, partition and offset."""
    registry = load_registry(data_dir)
    rows = pq.read_table(table_path(data_dir, "topic_records")).to_pylist()
    records = [
        Record(*row.values(), *read_frame(row["msg_value"], registry)) for row in rows
    ]
    return sorted(records, key=lambda record: record.position)


def load_readable_records(data_dir: str, table: str | None = None) -> list[Record]:
    return [
        record
        for record in records_of(data_dir)
        if record.reason is None
        and (table is None or record.topic == f"{TOPIC_PREFIX}.{table}")
    ]


def iter_partitions(data_dir: str) -> Iterator[tuple[tuple[str, int], list[Record]]]:
    for partition, records in groupby(
        records_of(data_dir), lambda record: record.position[:2]
    ):
        yield partition, list(records)
