"""File-backed test doubles for a message broker and other streaming sources."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rowtide.catalog import TOPIC_PREFIX
from rowtide.functions.times import epoch_ms, utc
from rowtide.sources.tables import SCHEMAS, stream_parquet
from tests.avro_codec import encode_frame
from tests.odd_tables import REGISTRY, SCHEMA_IDS

NOON = utc(2024, 1, 1, 12)


class Inbox:
    """A Parquet source directory. Each call to ``add`` writes one file."""

    def __init__(self, path: Path, schema: str):
        self.path, self.schema = path, schema
        path.mkdir()

    def add(self, *rows: tuple) -> None:
        records = pa.array(rows, to_arrow_type(StructType.fromDDL(self.schema)))
        temp_path = self.path / "_incoming"
        pq.write_table(pa.Table.from_struct_array(records), temp_path)
        temp_path.rename(self.path / f"{len(list(self.path.iterdir())):04d}.parquet")

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, str(self.path), self.schema)


def change(
    table: str,
    op: str = "c",
    at: datetime = NOON,
    version: int = 0,
    old: dict | None = None,
    **row,
) -> bytes:
    """Encode a framed CDC envelope using a test schema. ``old`` is an update's before image."""
    schema_id = SCHEMA_IDS[table][version]
    envelope = {
        "before": old,
        "before" if op == "d" else "after": row,
        "source": {},
        "op": op,
    }
    return encode_frame(
        schema_id, REGISTRY[schema_id], envelope | {"ts_ms": epoch_ms(at)}
    )


class FileBroker:
    """A fake broker with a topic archive, a schema registry listing and matching job options."""

    def __init__(self, root: Path):
        self.root = root
        self.archive = Inbox(root / "archive", SCHEMAS["topic_records"])
        self._next_offset = 0
        self.register(REGISTRY)

    def register(self, schema_ids) -> None:
        entries = [
            {"id": id_, "schema": json.dumps(REGISTRY[id_])} for id_ in schema_ids
        ]
        (self.root / "schemas").write_text(json.dumps(entries))

    def send(self, table: str, *values: bytes | None) -> None:
        values_with_offsets = enumerate(values, start=self._next_offset)
        topic = f"{TOPIC_PREFIX}.{table}"
        self.archive.add(
            *[
                (topic, 0, offset, NOON, None, value)
                for offset, value in values_with_offsets
            ]
        )
        self._next_offset += len(values)

    def options(self, **overrides) -> dict:
        return {
            "archive": str(self.archive.path),
            "registry_url": self.root.as_uri(),
            "state_dir": str(self.root / "state"),
            **overrides,
        }
