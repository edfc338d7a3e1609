"""Approximate word statistics over an unbounded topic; state does not grow with the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.counts import count_words
from keyloom.operators.records import split_words
from keyloom.operators.sketches import (
    SUMMARY_SCHEMA,
    frequent_items,
    update_frequent_items,
)
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import table_path
from keyloom.sources.topics import stream_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import run_foreach_batch, upsert_stream
from keyloom.streaming.state import open_result_table

# 2**14 registers: 8 KB per partition, with a standard error below one percent.
_SKETCH_LG_K = 14


def run_state_size_estimate(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Estimate each partition's word count state size as its number of distinct words.

    Maintains a table of exact ``occurrences`` and estimated ``distinct_words``, using one
    HyperLogLog sketch per partition.
    """
    # The sketch ignores empty strings, so hash the words first to include the empty token.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), _SKETCH_LG_K)
    sizes = (
        split_words(stream_records(spark, source, spread=True))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_estimate(sketch).alias("distinct_words"),
        )
    )
    table = open_result_table(spark, target, sizes.schema.toDDL(), ["partition_id"])
    upsert_stream(sizes, table, checkpoint)
    return table.read()


def approx_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct word counts per partition of ``word_stream_in``."""
    work_dir = new_work_dir(spark, "state_size")
    source = table_path(data_dir, "word_stream_in")
    return run_state_size_estimate(
        spark, source, f"{work_dir}/sizes", f"{work_dir}/checkpoint"
    )


def run_frequent_words(
    spark: SparkSession, source: str, target: str, checkpoint: str, one_in: int = 1000
) -> DataFrame:
    """Track heavy hitters: words with a relative frequency of at least ``1 / one_in``.

    ``target`` stores a summary of ``4 * one_in`` counters. Every word that meets the threshold
    is reported, and none below three quarters of it. The error in each count is at most a
    quarter of the threshold.
    """
    summary_table = StoredTable(spark, target, SUMMARY_SCHEMA, keep_history=False)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        counts = count_words(batch).toDF("item", "item_count")
        previous_summary = summary_table.read(before=write_id)
        summary_table.replace(
            update_frequent_items(previous_summary, counts, 4 * one_in), write_id
        )

    run_foreach_batch(
        stream_records(spark, source, spread=True), process_batch, checkpoint
    )
    return frequent_items(summary_table.read(), one_in).toDF("word", "approx_count")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the words that make up at least 0.1% of ``word_stream_in``."""
    work_dir = new_work_dir(spark, "frequent_words")
    source = table_path(data_dir, "word_stream_in")
    return run_frequent_words(
        spark, source, f"{work_dir}/summary", f"{work_dir}/checkpoint"
    )
