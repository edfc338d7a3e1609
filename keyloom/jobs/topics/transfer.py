"""Jobs that produce text records to topics and consume them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.partitioning import partition_for_key
from keyloom.functions.text import display_line
from keyloom.operators.records import (
    TIME_ORDER,
    drop_incomplete_records,
    swap_key_value,
)
from keyloom.plans.ordered import row_no, scan
from keyloom.plans.skew import broadcast_if_small
from keyloom.sources import broker, schemas
from keyloom.sources.loads import split_by_offset
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import (
    TEXT_TOPICS,
    read_records,
    read_table,
    read_topics,
    table_path,
)
from keyloom.sources.topics import (
    BROKER_SCHEME,
    FOLDER_SCHEME,
    RECORD_FIELDS,
    FolderTopic,
    count_partitions,
    from_count_topic,
    from_text_topic,
    open_topic,
    stream_records,
    stream_raw_records,
    to_text_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import publish_stream, run_foreach_batch


def produce(records: DataFrame, target: str, load_id: str) -> DataFrame:
    """Append text records to a topic as UTF-8 and return the topic's full contents."""
    topic = open_topic(records.sparkSession, target, RECORD_FIELDS)
    topic.publish(to_text_topic(records), load_id)
    return from_text_topic(topic.read()).select(records.columns)


def run_produce(
    spark: SparkSession, source: str, target: str, load_id: str
) -> DataFrame:
    """Append a table of text records to a topic. Idempotent per load ID for folder topics."""
    return produce(read_table(spark, source, schemas.TEXT_RECORDS), target, load_id)


def record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``org_to_env`` to a topic, retry the write, and return the topic's records."""
    source = table_path(data_dir, "org_to_env")
    target = new_work_dir(spark, "record_sink")
    run_produce(spark, source, target, "history")
    return run_produce(spark, source, target, "history")


def consume(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topic_name: str,
    counts: bool,
) -> DataFrame:
    """Like :func:`run_consume`, but also returns each record's ``msg_key`` and ``msg_value``."""
    schema = "partition_id bigint, log_offset bigint, msg_key string, msg_value string"
    output_table = StoredTable(spark, target, f"{schema}, display_line string")
    if counts:
        records = from_count_topic(
            stream_raw_records(spark, source), "msg_key", "msg_value"
        )
    else:
        records = stream_records(spark, source)
    line_col = display_line(F.lit(topic_name), "msg_key", "msg_value")
    run_foreach_batch(
        records.withColumn("display_line", line_col), output_table.append, checkpoint
    )
    return output_table.read()


def run_consume(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    topic_name: str,
    counts: bool = False,
) -> DataFrame:
    """Consume new records from a topic and write a display line for each.

    Values are decoded as text, or as 8-byte integers if ``counts`` is set. The first run starts
    from the earliest offset. Returns all lines written so far.
    """
    consumed = consume(spark, source, target, checkpoint, topic_name, counts)
    return consumed.drop("msg_key", "msg_value")


def produce_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce ``orgs`` in two batches, consume after each, and return the display lines."""
    work_dir = new_work_dir(spark, "produce_and_consume")
    topic = f"{FOLDER_SCHEME}{work_dir}/orgs"
    for index, batch in enumerate(
        split_by_offset(read_records(spark, data_dir, "orgs"), 2)
    ):
        produce(batch, topic, f"half-{index}")
        lines = run_consume(
            spark, topic, f"{work_dir}/lines", f"{work_dir}/checkpoint", "orgs"
        )
    return lines


def run_mirror(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Copy a stream of text records to a topic, for instance from or to a live broker."""
    topic = open_topic(spark, target, RECORD_FIELDS)
    publish_stream(to_text_topic(stream_records(spark, source)), topic, checkpoint)
    return from_text_topic(topic.read())


def build_delivery_report(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Count the ``sent``, ``received``, ``lost`` and ``extra`` records per ``topic``.

    Records are matched on topic, partition, offset and a content hash, so a modified record
    counts as both lost and extra.
    """
    content_hash = F.xxhash64("ts", "msg_key", F.isnull("msg_key"), "msg_value").alias(
        "content"
    )
    match_keys = ["topic", "partition_id", "log_offset", content_hash]
    combined = sent.select(*match_keys, F.lit(True).alias("is_sent")).unionByName(
        received.select(*match_keys, F.lit(False).alias("is_sent"))
    )
    record_counts = combined.groupBy(combined.columns[:-1]).agg(
        F.count_if("is_sent").alias("sent"),
        F.count_if(~F.col("is_sent")).alias("received"),
    )
    count_diff = F.col("sent") - F.col("received")
    return record_counts.groupBy("topic").agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("lost"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("extra"),
    )


def create_temp_topic_prefix(spark: SparkSession, work_dir: str) -> tuple[str, str]:
    """Return a topic prefix unique to this run and its transport (``broker`` or ``folder``).

    Uses the session's broker if one is configured, and otherwise the run's work directory.
    """
    if broker.is_configured(spark):
        return f"{BROKER_SCHEME}{work_dir.rpartition('/')[2]}.", "broker"
    return f"{FOLDER_SCHEME}{work_dir}/", "folder"


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the four text topics, read from the earliest offset, and return a delivery report.

    The targets are new broker topics or folder topics, as indicated by ``transport``.
    """
    work_dir = new_work_dir(spark, "delivery_check")
    prefix, transport = create_temp_topic_prefix(spark, work_dir)
    received = []
    for name in TEXT_TOPICS:
        locations = (
            table_path(data_dir, name),
            prefix + name,
            f"{work_dir}/checkpoints/{name}",
        )
        received.append(run_mirror(spark, *locations).withColumn("topic", F.lit(name)))
    report = build_delivery_report(
        read_topics(spark, data_dir), reduce(DataFrame.union, received)
    )
    return report.withColumn("transport", F.lit(transport))


def run_rekey(
    spark: SparkSession, source: str, target: str, load_id: str, partitions: int
) -> DataFrame:
    """Swap key and value, and append the records to a folder topic partitioned by the new key.

    Within each target partition, offsets are assigned in source event-time order and are
    contiguous with the previous load. Idempotent per load ID. Returns the topic's full contents.
    """
    fields = f"{RECORD_FIELDS}, new_partition bigint, new_offset bigint"
    topic = FolderTopic(spark, target, fields, folder_by="new_partition")
    if not topic.has(load_id):
        swapped = swap_key_value(
            drop_incomplete_records(read_table(spark, source, schemas.TEXT_RECORDS))
        )
        partitioned = swapped.withColumn(
            "new_partition", partition_for_key("msg_key", partitions)
        )
        max_offsets = (
            topic.read().groupBy("new_partition").agg(F.max("new_offset").alias("end"))
        )
        with_offsets = (
            scan(partitioned, ["new_partition"], TIME_ORDER, place=row_no())
            .join(broadcast_if_small(max_offsets), "new_partition", "left")
            .withColumn("new_offset", F.coalesce("end", F.lit(-1)) + F.col("place"))
        )
        topic.publish(to_text_topic(with_offsets), load_id)
    return from_text_topic(topic.read(), "new_key", "new_value").select(
        "partition_id",
        "log_offset",
        "ts",
        "new_key",
        "new_value",
        "new_partition",
        "new_offset",
    )


def rekey_through_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key ``orgs`` by pkc through a repartition topic with the source's partition count."""
    source = table_path(data_dir, "orgs")
    target = new_work_dir(spark, "pkcs_to_orgs_repartition")
    return run_rekey(
        spark, source, target, "history", max(count_partitions(spark, source), 1)
    )
