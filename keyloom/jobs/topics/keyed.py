"""Generic transformations on keyed text records: map, count, fold and deduplicate."""

from __future__ import annotations

from datetime import timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import micros
from keyloom.operators import records as steps
from keyloom.operators.processors import fold_in_order
from keyloom.operators.records import drop_incomplete_records, emit, flat_map, named
from keyloom.plans.shipping import register_pickle_by_value
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import read_records, table_path
from keyloom.sources.topics import (
    from_count_topic,
    from_text_topic,
    open_topic,
    stream_records,
    to_count_topic,
    to_text_topic,
)
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.order import rough_time_order, run_ordered_query
from keyloom.streaming.runner import publish_stream
from keyloom.streaming.state import open_state_table

register_pickle_by_value(__name__)


def swap_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the ``orgs`` records by pkc by swapping key and value."""
    return steps.swap_key_value(read_records(spark, data_dir, "orgs"))


def both_directions(key: Column, value: Column) -> Column:
    """Emit a keyed record followed by its swapped form, omitting the swap if the value is null."""
    return (
        F.when(key.isNull(), None)
        .when(value.isNull(), F.array(emit(key, value)))
        .otherwise(F.array(emit(key, value), emit(value, key)))
    )


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every ``orgs`` record in both directions, so it can be looked up by org or by pkc."""
    mapped = flat_map(read_records(spark, data_dir, "orgs"), both_directions)
    return named(mapped, "new_key", "new_value").select(
        "partition_id", "log_offset", "emit_no", "ts", "new_key", "new_value"
    )


def chain_digest(digest: str, value: str) -> str:
    """Return the next digest in a hash chain: the SHA-256 of the previous digest and the value."""
    return sha256((digest + value).encode()).hexdigest()


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-chain each sender's messages in time order; any edit or reordering changes the digest."""
    records = drop_incomplete_records(read_records(spark, data_dir, "word_stream_in"))
    return fold_in_order(records, "", chain_digest, "string").withColumnRenamed(
        "result", "digest"
    )


def run_count_by_key(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Maintain a running count of complete records per key, and publish each updated count.

    Returns the latest count published for each key.
    """
    counts = (
        drop_incomplete_records(stream_records(spark, source))
        .groupBy("msg_key")
        .count()
    )
    topic = open_topic(spark, target)
    publish_stream(
        to_count_topic(counts, "msg_key", "count"), topic, checkpoint, "update"
    )
    return from_count_topic(topic.latest(), "msg_key", "records")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per sender in ``word_stream_in``."""
    work_dir = new_work_dir(spark, "count_by_key")
    source = table_path(data_dir, "word_stream_in")
    return run_count_by_key(
        spark, source, f"{work_dir}/counts", f"{work_dir}/checkpoint"
    )


def run_drop_resends(
    spark: SparkSession, source: str, target: str, checkpoint: str, lateness: timedelta
) -> DataFrame:
    """Deduplicate a stream by timestamp, key and value.

    The input must be in event-time order to within ``lateness``. A record is evicted from state
    once the stream is more than ``lateness`` past it, as no duplicate can follow. Unlike streaming
    ``dropDuplicates``, this combines duplicates before the shuffle, so a sender stuck in a retry
    loop does not cause task skew. Returns all records published so far.
    """
    topic = open_topic(spark, target, "ts timestamp")
    dedup_state = get_dedup_state(spark, checkpoint)
    dedup_cols = dedup_state.schema.names

    def process_batch(batch: DataFrame, write_id: str) -> None:
        records = batch.select(dedup_cols)
        seen_records = dedup_state.read(before=write_id)
        is_duplicate = [
            records[name].eqNullSafe(seen_records[name]) for name in dedup_cols
        ]
        topic.publish(
            to_text_topic(records.distinct().join(seen_records, is_duplicate, "anti")),
            write_id,
        )
        combined_records = records.unionByName(seen_records)
        max_ts_micros = combined_records.agg(
            F.zeroifnull(F.max(F.unix_micros("ts")))
        ).first()[0]
        recent_records = combined_records.filter(
            F.unix_micros("ts") >= max_ts_micros - micros(lateness)
        )
        dedup_state.replace(recent_records.distinct(), write_id)

    stream = stream_records(spark, source, uncut=True)
    run_ordered_query(stream, rough_time_order(lateness), process_batch, checkpoint)
    return from_text_topic(topic.read()).select(dedup_cols)


def get_dedup_state(spark: SparkSession, checkpoint: str) -> StoredTable:
    """Return the state of :func:`run_drop_resends`: records whose duplicates may still arrive."""
    schema = "ts timestamp, msg_key string, msg_value string"
    return open_state_table(spark, checkpoint, "recent", schema)


def drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``word_stream_in`` without the duplicates caused by sender retries."""
    work_dir = new_work_dir(spark, "drop_resends")
    source = table_path(data_dir, "word_stream_in")
    return run_drop_resends(
        spark, source, f"{work_dir}/kept", f"{work_dir}/checkpoint", timedelta(0)
    )
