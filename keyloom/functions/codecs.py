"""Codecs for the two topic wire formats: UTF-8 text and signed 8-byte big-endian counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_BYTES = 8

# JSON options that preserve microsecond timestamp precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def encode_text(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes."""
    return _to_column(text).cast("binary")


def decode_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD."""
    return F.make_valid_utf8(_to_column(data).cast("string"))


def is_text(data: Column | str) -> Column:
    """Check whether the bytes are valid UTF-8. Null is considered valid."""
    return F.coalesce(F.is_valid_utf8(_to_column(data).cast("string")), F.lit(True))


def encode_count(count: Column | str) -> Column:
    """Encode an integer as eight big-endian bytes."""
    return F.unhex(
        F.lpad(F.hex(_to_column(count).cast("bigint")), 2 * COUNT_BYTES, "0")
    )


def decode_count(data: Column | str) -> Column:
    """Decode eight big-endian bytes as a signed integer. Return null for any other length."""
    return F.when(
        F.length(data) == COUNT_BYTES, F.conv(F.hex(data), 16, -10).cast("bigint")
    )


def is_count(data: Column | str) -> Column:
    """Check whether the bytes encode a count. Null is valid because it is a tombstone."""
    return F.coalesce(F.length(data) == COUNT_BYTES, F.lit(True))
