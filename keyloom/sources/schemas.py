"""Input schema definitions and schema validation."""

from __future__ import annotations

from pyspark.sql.types import StructType

TEXT_RECORDS = "partition_id bigint, log_offset bigint, ts timestamp, msg_key string, msg_value string"
WIRE_RECORDS = (
    "topic string, partition_id bigint, log_offset bigint, ts timestamp,"
    " key_bytes binary, value_bytes binary"
)
TOPIC_FORMATS = "topic string, value_format string"
OFFSET_COMMITS = "group_id string, topic string, partition_id bigint, next_offset bigint, commit_ts timestamp"
LOG_LINES = "run_id bigint, line_no bigint, line_text string"
DOCUMENTS = "doc_id bigint, text string"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_schema(actual: StructType, expected_ddl: str, label: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed.

    A column missing from a Parquet file is read as nulls, which jobs would silently skip.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
