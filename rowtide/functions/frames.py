"""Parsing of Confluent wire format frames: zero magic byte, four-byte schema id, one Avro datum."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
HEADER_BYTES = 5

# Error codes for unreadable frames, in validation order.
TOO_SMALL = "too_small"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"


def get_header_error(frame: Column) -> Column:
    """Return the header's error code, or null if the header is valid or the frame is null."""
    return F.when(F.length(frame) <= HEADER_BYTES, TOO_SMALL).when(
        F.substring(frame, 1, 1) != F.lit(MAGIC), BAD_MAGIC
    )


def schema_id(frame: Column) -> Column:
    """Return the unsigned big-endian schema id, or null if the header is invalid."""
    digits = F.conv(F.hex(F.substring(frame, 2, 4)), 16, 10)
    return F.when(get_header_error(frame).isNull(), digits.cast("long"))


def body(frame: Column) -> Column:
    return F.substr(frame, F.lit(HEADER_BYTES + 1))
