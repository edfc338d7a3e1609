"""Run user-defined stream processors with state that persists across query restarts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.codecs import LOSSLESS_JSON_OPTIONS
from keyloom.operators.processors import Processor, process_in_order
from keyloom.operators.ticks import TickingProcessor, process_partitions, store_schema
from keyloom.sources.stored import KeyedTable
from keyloom.sources.topics import from_text_topic, open_topic, to_text_topic
from keyloom.streaming.order import offset_order, run_ordered_query, time_order
from keyloom.streaming.state import open_keyed_state, open_state_table


def open_processor_state(
    spark: SparkSession, processor: Processor, checkpoint: str
) -> KeyedTable:
    """Open a processor's state table, with ``msg_key`` and the columns of its state schema."""
    schema = f"msg_key string, {processor.state_schema}"
    return open_keyed_state(spark, checkpoint, "states", schema, ["msg_key"])


def process_stream(
    records: DataFrame, processor: Processor, target: str, checkpoint: str
) -> DataFrame:
    """Run a processor over an ``uncut`` stream of text records and append its output to a topic.

    Each key's records are processed in time order. ``transformWithState`` is not used because it
    would require sorting a key's entire batch in Python memory. Each output row is published as
    a JSON value under the input record's key. Returns all rows emitted so far.
    """
    spark = records.sparkSession
    state_table = open_processor_state(spark, processor, checkpoint)
    topic = open_topic(spark, target, processor.output_schema)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        prior_states = state_table.read(
            before=write_id, matching=batch.select("msg_key").distinct()
        )
        processed = process_in_order(batch, processor, prior_states)
        value = F.to_json(
            F.struct(*processed.outputs.columns[1:]), LOSSLESS_JSON_OPTIONS
        )
        topic.publish(to_text_topic(processed.outputs, "msg_key", value), write_id)
        state_table.upsert(processed.states, write_id)

    run_ordered_query(records, time_order(), process_batch, checkpoint)
    return from_text_topic(topic.read(), value="_json").drop("_json")


def process_stream_with_ticks(
    records: DataFrame,
    processor: TickingProcessor,
    interval: timedelta,
    target: str,
    checkpoint: str,
) -> DataFrame:
    """Run a ticking processor over an ``uncut`` stream of text records and publish its output.

    Each output row is published as a JSON value, keyed by its first column. Returns all rows
    emitted so far, each with its ``partition_id`` and the stream time ``tick_ts``.
    """
    spark = records.sparkSession
    table_name = f"store-{processor.store_name}"
    state_table = open_state_table(
        spark, checkpoint, table_name, store_schema(processor)
    )
    fields = f"tick_ts timestamp, partition_id bigint, {processor.output_schema}"
    topic = open_topic(spark, target, fields)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        processed = process_partitions(
            batch, processor, interval, state_table.read(before=write_id)
        )
        output_cols = processed.outputs.columns[2:]
        key = F.col(output_cols[0]).cast("string")
        value = F.to_json(F.struct(*output_cols), LOSSLESS_JSON_OPTIONS)
        topic.publish(to_text_topic(processed.outputs, key, value), write_id)
        state_table.replace(processed.states, write_id)

    run_ordered_query(records, offset_order(), process_batch, checkpoint)
    published = topic.read()
    return published.select("partition_id", "tick_ts", *published.columns[4:])
