"""Catalog of CDC source tables: declared fields and derived topic and audit table names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowtide.errors import UndeclaredTableError

# The connector's server name and the source database. Topics are named "<prefix>.<table>".
TOPIC_PREFIX = "dbserver1.inventory"

# The columns captured from each source table, primary key first. All are stored as strings.
DECLARED_FIELDS = {
    "customers": ("id", "first_name", "last_name", "email"),
    "addresses": ("id", "customer_id", "street", "city", "state", "zip", "type"),
    "impressions": ("id", "ads_id"),
    "clicks": ("id", "ads_id"),
}


@dataclass(frozen=True)
class CapturedTable:
    """A source table whose change events are published to a dedicated topic."""

    name: str
    fields: tuple[str, ...]
    topic_prefix: str = TOPIC_PREFIX
    target_table: str | None = None

    @property
    def topic(self) -> str:
        return f"{self.topic_prefix}.{self.name}"

    @property
    def audit_table(self) -> str:
        return self.target_table or f"{self.name}_cdc"

    @property
    def key(self) -> str:
        return self.fields[0]

    @property
    def value_fields(self) -> tuple[str, ...]:
        """The declared fields, excluding the primary key."""
        return self.fields[1:]


def get_declared_table(
    name: str,
    declarations: Mapping[str, Sequence[str]] = DECLARED_FIELDS,
    topic_prefix: str = TOPIC_PREFIX,
) -> CapturedTable:
    """Look up a table by name, raising ``UndeclaredTableError`` if it has no declared fields."""
    if not declarations.get(name):
        known = ", ".join(sorted(declarations))
        raise UndeclaredTableError(
            f"no fields are declared for table {name!r} (declared: {known})"
        )
    return CapturedTable(name, tuple(declarations[name]), topic_prefix)


def envelope_schema(
    after: Sequence[str] = (), before: Sequence[str] = ()
) -> StructType:
    """Build a CDC envelope schema with only the requested before and after image fields."""
    schema = StructType(
        [StructField("op", StringType()), StructField("ts_ms", LongType())]
    )
    for image, fields in (("before", before), ("after", after)):
        if fields:
            schema.add(
                image,
                StructType([StructField(field, StringType()) for field in fields]),
            )
    return schema


CUSTOMERS = get_declared_table("customers")
ADDRESSES = get_declared_table("addresses")
IMPRESSIONS = get_declared_table("impressions")
CLICKS = get_declared_table("clicks")
ALL_TABLES = (CUSTOMERS, ADDRESSES, IMPRESSIONS, CLICKS)
