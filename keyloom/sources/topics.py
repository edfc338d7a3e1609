"""Topics: append-only logs of ``key_bytes`` and ``value_bytes``, plus additional typed fields.

Jobs identify a topic by its location. With ``broker:<name>`` and ``topic:<folder>``, every record
has a partition, an offset and a timestamp, so any consumer can read it. A plain directory path is
cheaper to write: its records contain only the fields supplied by the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from keyloom import settings
from keyloom.functions.codecs import (
    decode_count,
    decode_text,
    encode_count,
    encode_text,
)
from keyloom.functions.partitioning import partition_for_key
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import OrderedGroups, row_no
from keyloom.plans.skew import broadcast_if_small
from keyloom.sources import schemas
from keyloom.sources.broker import BrokerTopic
from keyloom.sources.files import Folder
from keyloom.sources.stored import SEGMENT_NO, StoredTable
from keyloom.sources.tables import read_table, stream_table

BROKER_SCHEME = "broker:"
FOLDER_SCHEME = "topic:"

# Fields of a topic that stores each record's partition, offset and timestamp.
RECORD_FIELDS = "partition_id bigint, log_offset bigint, ts timestamp"
RAW_RECORD_FIELDS = f"topic string, {RECORD_FIELDS}"


class FolderTopic:
    """A Parquet-backed topic with atomic, idempotent writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str = "",
        folder_by: str | None = None,
    ):
        schema = ", ".join(
            filter(None, ["key_bytes binary, value_bytes binary", fields])
        )
        self._table = StoredTable(spark, path, schema, folder_by)

    def has(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been published."""
        return self._table.has(write_id)

    def publish(self, records: DataFrame, write_id: str) -> None:
        """Append records unless ``write_id`` has already been published."""
        self._table.append(records, write_id)

    def read(self) -> DataFrame:
        """Return all records currently in the topic."""
        return self._table.read()

    def latest(self) -> DataFrame:
        """Return the latest changelog record per key. Keys must be unique within each write."""
        segments = self._table.live_segments()
        records = self._table.read_numbered(segments)
        if len(segments) <= 1:
            return records.drop(SEGMENT_NO)
        latest = F.max_by(F.struct(*self._table.schema.names[1:]), SEGMENT_NO)
        return (
            records.groupBy("key_bytes")
            .agg(latest.alias("last"))
            .select("key_bytes", "last.*")
        )

    def stream(self, *, uncut: bool = True) -> DataFrame:
        """Stream the topic from the earliest record, or resume from the query's checkpoint.

        ``uncut`` is always in effect: a write is never split across micro-batches, so writes
        cannot be read out of order.
        """
        table = self._table
        Folder(table.spark, table.path).create()
        reader = table.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(table.path)


class NextOffsets:
    """Tracks the next offset per partition. ``partition`` declares the partition columns as DDL."""

    def __init__(
        self, spark: SparkSession, path: str, partition: str = "partition_id bigint"
    ):
        self._table = StoredTable(
            spark, path, f"{partition}, _next bigint", keep_history=False
        )
        self._partition = self._table.schema.names[:-1]

    def assign(
        self,
        records: DataFrame,
        write_id: str,
        order: Sequence[str],
        tie_breakers: Sequence[str] = (),
    ) -> DataFrame:
        """Assign the next ``log_offset`` values per partition. A replay gets the same offsets."""
        records = materialize(records)
        start_offsets = self._table.read(before=write_id)
        increments = records.select(
            *self._partition, F.lit(1).alias("_next")
        ).unionByName(start_offsets)
        end_offsets = increments.groupBy(self._partition).agg(
            F.sum("_next").alias("_next")
        )
        self._table.replace(end_offsets, write_id)
        groups = OrderedGroups(records, self._partition, order)
        numbered = groups.scan(records, ties=tie_breakers, _no=row_no())
        joined = numbered.join(
            broadcast_if_small(start_offsets), self._partition, "left"
        )
        return joined.withColumn("log_offset", F.zeroifnull("_next") + F.col("_no") - 1)


class PartitionedTopic(FolderTopic):
    """A Parquet-backed topic that fills in missing ``RECORD_FIELDS``, as a broker would.

    The partition is derived from the key, and the timestamp is the publish time. Offsets are
    contiguous. Within a write, records with the same key are ordered by their fields.
    """

    def __init__(self, spark: SparkSession, path: str, fields: str = ""):
        super().__init__(spark, path, fields)
        columns = self._table.schema.names
        missing = [
            field
            for field in RECORD_FIELDS.split(", ")
            if field.split()[0] not in columns
        ]
        self._complete = FolderTopic(
            spark, path, ", ".join(filter(None, [fields, *missing]))
        )
        self._offsets = NextOffsets(spark, f"{path}/_offsets")

    def publish(self, records: DataFrame, write_id: str) -> None:
        """Append records unless ``write_id`` has already been published."""
        schema = self._table.schema
        records = records.select(schema.names)
        fields = schema.fields[2:]
        if "partition_id" not in schema.names:
            num_partitions = settings.get_topic_partitions(records.sparkSession)
            records = records.withColumn(
                "partition_id", partition_for_key("key_bytes", num_partitions)
            )
        if "log_offset" not in schema.names:
            sort_cols = (
                f.name
                for f in fields[:1]
                if isinstance(f.dataType, LongType | TimestampType)
            )
            sort_key = F.coalesce(
                *(F.col(name).cast("long") for name in sort_cols), F.lit(0)
            )
            records = records.withColumns(
                {"_lead": sort_key, "_key": F.xxhash64("key_bytes")}
            )
            records = self._offsets.assign(
                records, write_id, ["_lead", "_key"], schema.names[2:]
            )
        if "ts" not in schema.names:
            records = records.withColumn("ts", F.current_timestamp())
        self._complete.publish(records, write_id)


Topic = FolderTopic | BrokerTopic


def is_topic(location: str) -> bool:
    """Return whether ``location`` refers to a topic whose records all have ``RECORD_FIELDS``."""
    return location.startswith((BROKER_SCHEME, FOLDER_SCHEME))


def open_topic(
    spark: SparkSession, location: str, fields: str = "", *, ordered: bool = True
) -> Topic:
    """Open the topic at ``location``. ``fields`` declares its additional columns as DDL.

    With ``ordered=False``, records with the same key may be sent in any order within a write.
    """
    if location.startswith(BROKER_SCHEME):
        return BrokerTopic(
            spark, location.removeprefix(BROKER_SCHEME), fields, ordered=ordered
        )
    if location.startswith(FOLDER_SCHEME):
        return PartitionedTopic(spark, location.removeprefix(FOLDER_SCHEME), fields)
    return FolderTopic(spark, location, fields)


def stream_records(
    spark: SparkSession,
    location: str,
    *,
    spread: bool = False,
    files_per_batch: int | None = None,
    uncut: bool = False,
) -> DataFrame:
    """Stream text records from ``broker:<name>``, ``topic:<folder>`` or a table path.

    See :func:`keyloom.sources.tables.stream_table` for the options.
    """
    if is_topic(location):
        return from_text_topic(
            open_topic(spark, location, RECORD_FIELDS).stream(uncut=uncut)
        )
    options = {"spread": spread, "files_per_batch": files_per_batch, "uncut": uncut}
    return stream_table(spark, location, schemas.TEXT_RECORDS, **options)


def stream_raw_records(
    spark: SparkSession, location: str, *, uncut: bool = False
) -> DataFrame:
    """Stream raw records from a topic or a table path.

    For a Parquet-backed topic, the topic name defaults to the directory name.
    """
    if is_topic(location):
        return _to_raw_records(
            open_topic(spark, location, RAW_RECORD_FIELDS).stream(uncut=uncut), location
        )
    return stream_table(spark, location, schemas.WIRE_RECORDS, uncut=uncut)


def read_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the currently available raw records. Batch version of :func:`stream_raw_records`."""
    if is_topic(location):
        return _to_raw_records(
            open_topic(spark, location, RAW_RECORD_FIELDS).read(), location
        )
    return read_table(spark, location, schemas.WIRE_RECORDS)


def count_partitions(spark: SparkSession, path: str) -> int:
    """Count the distinct partition IDs currently in a table of text records."""
    return read_table(spark, path, "partition_id bigint").distinct().count()


def to_text_topic(
    df: DataFrame, key: Column | str = "msg_key", value: Column | str = "msg_value"
) -> DataFrame:
    """Encode rows as topic records with a text key and a text value."""
    return df.withColumns(
        {"key_bytes": encode_text(key), "value_bytes": encode_text(value)}
    )


def from_text_topic(
    records: DataFrame, key: str = "msg_key", value: str = "msg_value"
) -> DataFrame:
    """Decode the key and value of text topic records into the named columns."""
    return _decode_records(records, key, decode_text("value_bytes").alias(value))


def to_count_topic(df: DataFrame, key: str, count: str) -> DataFrame:
    """Encode rows as topic records with a text key and an 8-byte count."""
    return df.withColumns(
        {"key_bytes": encode_text(key), "value_bytes": encode_count(count)}
    )


def from_count_topic(records: DataFrame, key: str, count: str) -> DataFrame:
    """Decode the key and count of count topic records into the named columns."""
    return _decode_records(records, key, decode_count("value_bytes").alias(count))


def _to_raw_records(records: DataFrame, location: str) -> DataFrame:
    topic_name = location.partition(":")[2].rstrip("/").rpartition("/")[2]
    metadata_cols = (
        F.coalesce("topic", F.lit(topic_name)).alias("topic"),
        "partition_id",
        "log_offset",
        "ts",
    )
    return records.select(*metadata_cols, "key_bytes", "value_bytes")


def _decode_records(records: DataFrame, key: str, value: Column) -> DataFrame:
    decoded = records.select(decode_text("key_bytes").alias(key), value, "*")
    return decoded.drop("key_bytes", "value_bytes")
