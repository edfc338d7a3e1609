"""Word counts per input partition, without re-keying."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import words
from keyloom.functions.times import SECOND
from keyloom.operators.counts import count_words
from keyloom.operators.snapshots import count_snapshots
from keyloom.sources.files import count_files
from keyloom.sources.tables import read_records, table_path
from keyloom.sources.topics import (
    from_count_topic,
    open_topic,
    stream_records,
    to_count_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.clock import StreamClock
from keyloom.streaming.order import offset_order, run_ordered_query
from keyloom.streaming.runner import publish_stream, read_state_store
from keyloom.streaming.state import RunningAggregates, state_path


def partition_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-partition and global count of each word in ``word_stream_in``.

    The difference shows how much a job undercounts if it does not re-key by word.
    """
    records = read_records(spark, data_dir, "word_stream_in", spread=True)
    # The window input is pre-aggregated: one row per word and partition, even for frequent words.
    total_count = F.sum("word_count").over(Window.partitionBy("word"))
    return count_words(records, "partition_id").withColumn("total_count", total_count)


def run_partition_word_count(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running word counts per partition and publish each update.

    Returns all updates published so far.
    """
    records = stream_records(
        spark, source, spread=True, files_per_batch=files_per_batch
    )
    counts = count_words(records, "partition_id")
    topic = open_topic(spark, target, "partition_id bigint")
    publish_stream(
        to_count_topic(counts, "word", "word_count"), topic, checkpoint, "update"
    )
    return from_count_topic(topic.read(), "word", "word_count")


def run_state_scan(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read per-partition word counts directly from a checkpoint's state store.

    Access is read-only, so the job can keep running or be resumed later.
    """
    state = read_state_store(spark, checkpoint)
    return state.selectExpr("key.partition_id", "key.word", "value.count AS word_count")


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per partition of ``word_stream_in`` in several batches and return the state."""
    work_dir = new_work_dir(spark, "state_scan")
    source = table_path(data_dir, "word_stream_in")
    records = read_records(spark, data_dir, "word_stream_in")
    if count_files(records) < 2:
        # Micro-batches read whole files, so a single-file table must be split first.
        source = f"{work_dir}/input"
        records_per_file = (
            records.count() // (2 * spark.sparkContext.defaultParallelism) + 1
        )
        records.write.option("maxRecordsPerFile", records_per_file).parquet(source)
    files_per_batch = (count_files(spark.read.parquet(source)) + 1) // 2
    target = f"{work_dir}/word_count_out"
    checkpoint = f"{work_dir}/checkpoint"
    run_partition_word_count(spark, source, target, checkpoint, files_per_batch)
    return run_state_scan(spark, checkpoint)


def run_word_count_periodic(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta = SECOND,
) -> DataFrame:
    """Count words per partition and publish a full snapshot once per stream-time interval.

    Each partition is processed in offset order. Words after a partition's last tick are held in
    state until its next tick. Returns all snapshots published so far.
    """
    topic = open_topic(spark, target, "partition_id bigint, tick_ts timestamp")
    clock = StreamClock(spark, checkpoint)
    schema = "partition_id bigint, item string, item_count bigint"
    agg_exprs = {"item_count": F.sum("item_count")}
    totals = RunningAggregates(
        spark, state_path(checkpoint, "counts"), schema, agg_exprs
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        previous_state = clock.before(write_id), partial(totals.read, write_id)
        result = count_snapshots(batch, words("msg_value"), interval, *previous_state)
        topic.publish(to_count_topic(result.snapshots, "item", "item_count"), write_id)
        totals.add(result.increases, write_id)
        clock.advance(result.times, write_id)

    records = stream_records(spark, source, spread=True, uncut=True).drop("msg_key")
    run_ordered_query(records, offset_order(), process_batch, checkpoint)
    published = from_count_topic(topic.read(), "word", "word_count")
    return published.select("partition_id", "tick_ts", "word", "word_count")


def word_count_periodic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all per-second snapshots of the per-partition word counts of ``word_stream_in``."""
    work_dir = new_work_dir(spark, "word_count_periodic")
    source = table_path(data_dir, "word_stream_in")
    return run_word_count_periodic(
        spark, source, f"{work_dir}/word_count_out", f"{work_dir}/checkpoint"
    )
