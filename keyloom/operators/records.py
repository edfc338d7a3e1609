"""Stateless transformations of text records, for both batch and streaming DataFrames.

A text record has the columns ``partition_id, log_offset, ts, msg_key, msg_value``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import words

# Sort order across partitions: event time, with ties broken by partition and offset.
TIME_ORDER = ("ts", "partition_id", "log_offset")
POSITION_TYPE = "struct<ts: timestamp, partition_id: bigint, log_offset: bigint>"

RecordFunction = Callable[[Column, Column], Column]


def position() -> Column:
    """Return a record's position in event-time order as a sortable struct."""
    return F.struct(*TIME_ORDER)


def named(records: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Rename ``msg_key`` and ``msg_value`` to ``key_col`` and ``value_col``."""
    return records.withColumnsRenamed({"msg_key": key_col, "msg_value": value_col})


def drop_incomplete_records(
    records: DataFrame, key_col: str = "msg_key", value_col: str = "msg_value"
) -> DataFrame:
    """Drop records with a null key or value, and rename those two columns."""
    return named(
        records.filter(F.isnotnull("msg_key") & F.isnotnull("msg_value")),
        key_col,
        value_col,
    )


def swap_key_value(records: DataFrame) -> DataFrame:
    """Swap each record's key and value, preserving its timestamp, partition and offset."""
    return records.withColumns(
        {"msg_key": F.col("msg_value"), "msg_value": F.col("msg_key")}
    )


def key_by(records: DataFrame, key_func: RecordFunction) -> DataFrame:
    """Set each record's key to ``key_func(key, value)``."""
    return records.withColumn("msg_key", key_func(F.col("msg_key"), F.col("msg_value")))


def split_words(df: DataFrame, text_col: str = "msg_value") -> DataFrame:
    """Explode a text column into one row per ``word``, with a zero-based ``word_no``."""
    return df.select("*", F.posexplode(words(text_col)).alias("word_no", "word")).drop(
        text_col
    )


def emit(key: Column, value: Column) -> Column:
    """Build one key-value output struct for a function passed to :func:`flat_map`."""
    return F.struct(key.alias("key"), value.alias("value"))


def flat_map(records: DataFrame, func: RecordFunction) -> DataFrame:
    """Map each record to zero or more records, indexed by a zero-based ``emit_no``.

    ``func(key, value)`` returns an array of :func:`emit` structs, or null for no output.
    """
    outputs = F.posexplode(func(F.col("msg_key"), F.col("msg_value")))
    exploded = records.select("*", outputs.alias("emit_no", "_out"))
    updated_cols = {"msg_key": F.col("_out.key"), "msg_value": F.col("_out.value")}
    return exploded.withColumns(updated_cols).drop("_out")


def from_python(
    func: Callable[[str | None, str | None], Iterable[tuple[str | None, str | None]]],
) -> RecordFunction:
    """Wrap a Python function that yields ``(key, value)`` pairs as a UDF for :func:`flat_map`.

    Rows are serialized to Python in Arrow batches. Native column expressions are faster, so
    prefer them where possible.
    """
    return F.udf(
        lambda key, value: list(func(key, value) or ()),
        "array<struct<key: string, value: string>>",
        useArrow=True,
    )
