"""Jobs that decode topics replicated as raw bytes with at-least-once delivery.

Rows with the same topic, partition and offset are duplicates of one record. A ``source`` is a
table of raw records, or a topic at ``broker:<name>`` or ``topic:<folder>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.codecs import decode_count, decode_text, is_count, is_text
from keyloom.functions.text import display_line
from keyloom.operators.lists import get_latest_per_key
from keyloom.operators.records import POSITION_TYPE
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import broadcast_if_small
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import read_table, table_path
from keyloom.sources.topics import read_raw_records, stream_raw_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import run_foreach_batch, upsert_stream
from keyloom.streaming.state import open_result_table

RECORD_ID = ["topic", "partition_id", "log_offset"]
ALL_TOPICS = "*"

_METADATA_FIELDS = "topic string, partition_id bigint, log_offset bigint, ts timestamp"
_DECODED_TEXT_SCHEMA = (
    f"{_METADATA_FIELDS}, msg_key string, msg_value string, well_formed boolean"
)
_DECODED_COUNT_SCHEMA = (
    f"{_METADATA_FIELDS}, msg_key string, count_value bigint, display_line string"
)


def decode_text_records(raw_records: DataFrame, formats: DataFrame) -> DataFrame:
    """Deduplicate records and decode them as text, excluding count topics.

    Malformed bytes are replaced, and ``well_formed`` is false for the affected records. Accepts
    batch or streaming input; streaming keeps every record ID in Spark's state store.
    """
    schemas.require_schema(raw_records.schema, schemas.WIRE_RECORDS, "wire records")
    records = raw_records.join(_get_count_topics(formats), "topic", "left_anti")
    deduped = (
        records.dropDuplicates(RECORD_ID)
        if raw_records.isStreaming
        else records.distinct()
    )
    return deduped.select(
        *RECORD_ID,
        "ts",
        decode_text("key_bytes").alias("msg_key"),
        decode_text("value_bytes").alias("msg_value"),
        (is_text("key_bytes") & is_text("value_bytes")).alias("well_formed"),
    )


def run_record_scan(
    spark: SparkSession,
    source: str,
    formats: str,
    target: str,
    checkpoint: str | None = None,
) -> DataFrame:
    """Decode raw records from text topics into a table partitioned by topic, and return it.

    Without a checkpoint, the table is overwritten. With one, the source is read as a stream and
    only records not already in the table are appended.
    """
    topic_formats = read_table(spark, formats, schemas.TOPIC_FORMATS)
    table = StoredTable(spark, target, _DECODED_TEXT_SCHEMA, folder_by="topic")
    if checkpoint is None:
        return table.replace(
            decode_text_records(read_raw_records(spark, source), topic_formats)
        )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        decoded = decode_text_records(batch, topic_formats)
        table.append(
            table.unknown(decoded, RECORD_ID, before=write_id, time="ts"), write_id
        )

    run_foreach_batch(stream_raw_records(spark, source), process_batch, checkpoint)
    return table.read()


def record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the text topics in ``wire_records``."""
    return run_record_scan(
        spark, *_wire_sources(data_dir), new_work_dir(spark, "text_records")
    )


def run_count_consumer(
    spark: SparkSession,
    source: str,
    formats: str,
    target: str,
    quarantine: str,
    checkpoint: str,
) -> DataFrame:
    """Decode the count topics in a raw record stream into integers and display lines.

    The table at ``formats`` identifies the count topics; pass ``*`` to include all topics.
    Records whose value is neither null nor eight bytes long go to ``quarantine`` unchanged. Each
    record is written exactly once to one of the two tables, even if a duplicate arrives in a
    later micro-batch. Returns all records decoded so far.
    """
    decoded_table = StoredTable(spark, target, _DECODED_COUNT_SCHEMA)
    quarantine_table = StoredTable(spark, quarantine, schemas.WIRE_RECORDS)
    records = stream_raw_records(spark, source)
    if formats != ALL_TOPICS:
        count_topics = _get_count_topics(
            read_table(spark, formats, schemas.TOPIC_FORMATS)
        )
        records = records.join(count_topics, "topic", "left_semi")

    def process_batch(batch: DataFrame, write_id: str) -> None:
        new_records = batch.distinct()
        for table in (decoded_table, quarantine_table):
            new_records = table.unknown(
                new_records, RECORD_ID, before=write_id, time="ts"
            )
        new_records = materialize(new_records)
        quarantine_table.append(new_records.filter(~is_count("value_bytes")), write_id)
        counts = new_records.filter(is_count("value_bytes")).withColumns(
            {
                "msg_key": decode_text("key_bytes"),
                "count_value": decode_count("value_bytes"),
            }
        )
        line_col = display_line("topic", "msg_key", "count_value")
        decoded_table.append(counts.withColumn("display_line", line_col), write_id)

    run_foreach_batch(records, process_batch, checkpoint)
    return decoded_table.read().drop("ts")


def count_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the well-formed records from the count topics in ``wire_records``."""
    work_dir = new_work_dir(spark, "count_topic_consume")
    output_paths = (
        f"{work_dir}/counts",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
    )
    return run_count_consumer(spark, *_wire_sources(data_dir), *output_paths)


def run_changelog_table(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Upsert the latest value per topic and key into a table; a null value deletes its key.

    Records are ordered by event time, so late and duplicate records are safe. A deleted key is
    retained as a timestamped tombstone so that an older record cannot restore it. Returns the
    non-deleted rows with hex-encoded keys and values.
    """
    schema = f"topic string, key_bytes binary, last {POSITION_TYPE}, value_bytes binary"
    table = open_result_table(spark, target, schema, ["topic", "key_bytes"])
    keyed_records = stream_raw_records(spark, source).filter("key_bytes IS NOT NULL")
    upsert_stream(
        get_latest_per_key(keyed_records, table.keys, "value_bytes"), table, checkpoint
    )
    active_records = table.read().filter("value_bytes IS NOT NULL")
    return active_records.selectExpr(
        "topic", "hex(key_bytes) AS key_hex", "hex(value_bytes) AS value_hex", "last.ts"
    )


def changelog_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each non-deleted key in ``wire_records``."""
    work_dir = new_work_dir(spark, "changelog_table")
    source = table_path(data_dir, "wire_records")
    return run_changelog_table(
        spark, source, f"{work_dir}/latest", f"{work_dir}/checkpoint"
    )


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per topic in ``wire_records`` before and after log compaction.

    Compaction retains the record with the highest offset per partition and key, unless it is a
    tombstone (null value). Records with a null key cannot be compacted and are all retained.
    """
    records = read_table(
        spark, table_path(data_dir, "wire_records"), schemas.WIRE_RECORDS
    )
    sizes = records.select(
        *RECORD_ID, "key_bytes", F.length("value_bytes").alias("value_size")
    )
    size = F.zeroifnull(F.length("key_bytes")) + F.zeroifnull("value_size")
    latest_size = F.length("key_bytes") + F.max_by("value_size", "log_offset")
    key_stats = (
        sizes.distinct()
        .groupBy("topic", "partition_id", "key_bytes")
        .agg(
            F.count("*").alias("records"),
            F.sum(size).alias("bytes"),
            latest_size.alias("kept"),
        )
    )
    return key_stats.groupBy("topic").agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.expr("sum(if(key_bytes IS NULL, records, int(kept IS NOT NULL)))").alias(
            "kept_records"
        ),
        F.expr("sum(if(key_bytes IS NULL, bytes, zeroifnull(kept)))").alias(
            "kept_bytes"
        ),
    )


def _get_count_topics(formats: DataFrame) -> DataFrame:
    schemas.require_schema(formats.schema, schemas.TOPIC_FORMATS, "topic formats")
    return broadcast_if_small(formats.filter("value_format = 'long'").select("topic"))


def _wire_sources(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "wire_records"), table_path(data_dir, "topic_formats")
