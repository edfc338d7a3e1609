"""Word counts over event-time windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.times import SECOND, slot, time_bucket_start
from keyloom.operators.counts import count_words
from keyloom.operators.stream_time import is_late
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import broadcast_if_small, lookup_join
from keyloom.sources import schemas
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import table_path
from keyloom.sources.topics import stream_records
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.clock import StreamClock
from keyloom.streaming.order import offset_order, run_ordered_query
from keyloom.streaming.runner import run_foreach_batch
from keyloom.streaming.state import RunningAggregates, open_result_table, state_path

_RECORD_ID = ["partition_id", "log_offset"]


def run_windowed_word_count(
    spark: SparkSession,
    source: str,
    target: str,
    late_target: str,
    checkpoint: str,
    window: timedelta = 10 * SECOND,
    lateness: timedelta = 30 * SECOND,
) -> DataFrame:
    """Maintain word counts per tumbling window, routing late records to a separate table.

    A record more than ``lateness`` behind its partition's stream time goes to ``late_target`` and
    is not counted. A watermark cannot do this: it is shared by all partitions and drops late
    records silently.
    """
    schema = "window_start timestamp, word string, word_count bigint"
    counts = RunningAggregates(
        spark, target, schema, {"word_count": F.sum("word_count")}
    )
    late_table = StoredTable(spark, late_target, schemas.TEXT_RECORDS)
    clock = StreamClock(spark, checkpoint)

    def process_batch(batch: DataFrame, write_id: str) -> None:
        # Sort only timestamps and offsets; payloads are not shuffled if few records are late.
        event_times = materialize(batch.select(*_RECORD_ID, "ts"))
        stream_times = clock.stamp(event_times, write_id)
        late_ids = broadcast_if_small(
            materialize(stream_times.filter(is_late(lateness)).select(_RECORD_ID))
        )
        late_table.append(batch.join(late_ids, _RECORD_ID, "left_semi"), write_id)
        on_time = batch.join(late_ids, _RECORD_ID, "left_anti")
        windowed = on_time.withColumn(
            "window_start", time_bucket_start(slot("ts", window), window)
        )
        counts.add(count_words(windowed, "window_start"), write_id)
        clock.advance(event_times, write_id)

    run_ordered_query(
        stream_records(spark, source, uncut=True),
        offset_order(),
        process_batch,
        checkpoint,
    )
    return counts.read()


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ``word_stream_in`` per 10-second window, allowing 30 seconds of lateness."""
    work_dir = new_work_dir(spark, "windowed_word_count")
    source = table_path(data_dir, "word_stream_in")
    return run_windowed_word_count(
        spark,
        source,
        f"{work_dir}/counts",
        f"{work_dir}/late_records",
        f"{work_dir}/checkpoint",
    )


def run_top_words(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    window: timedelta = 20 * SECOND,
    slide: timedelta = 5 * SECOND,
    top: int = 10,
) -> DataFrame:
    """Maintain a table of the most frequent words per sliding window, with no lateness limit.

    Words are pre-aggregated into panes of length ``slide``. Each micro-batch re-aggregates and
    ranks only the windows that contain an updated pane. Ties are broken by word, in code point
    order.
    """
    if window < slide or window % slide:
        raise ValueError(
            f"the window ({window}) must be a multiple of the slide ({slide})"
        )
    max_pane_offset = window // slide - 1
    schema = "pane bigint, word string, word_count bigint"
    agg_exprs = {"word_count": F.sum("word_count")}
    pane_state = RunningAggregates(
        spark, state_path(checkpoint, "panes"), schema, agg_exprs
    )
    top_words_table = open_result_table(
        spark,
        target,
        "window_start timestamp, word_rank int, word string, word_count bigint",
        ["window_start", "word_rank"],
    )
    start_col = F.explode(F.sequence(F.col("pane") - max_pane_offset, "pane")).alias(
        "start"
    )
    pane_col = F.explode(F.sequence("start", F.col("start") + max_pane_offset)).alias(
        "pane"
    )
    # Filtering on row_number lets Spark keep only each task's top rows before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("start").orderBy(F.desc("word_count"), "word")
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        batch_counts = count_words(batch.withColumn("pane", slot("ts", slide)), "pane")
        updated_counts = pane_state.add(batch_counts, write_id)
        updated_windows = materialize(updated_counts.select(start_col).distinct())
        pane_counts = pane_state.read(
            matching=updated_windows.select(pane_col).distinct()
        )
        top_words = (
            lookup_join(
                pane_counts.select("*", start_col),
                updated_windows,
                ["start"],
                "left_semi",
            )
            .groupBy("start", "word")
            .agg(F.sum("word_count").alias("word_count"))
            .withColumn("word_rank", rank)
            .filter(F.col("word_rank") <= top)
            .withColumn("window_start", time_bucket_start(F.col("start"), slide))
        )
        top_words_table.upsert(top_words, write_id)

    run_foreach_batch(
        stream_records(spark, source, spread=True), process_batch, checkpoint
    )
    return top_words_table.read()


def top_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words in ``word_stream_in`` per 20-second window with a 5-second slide."""
    work_dir = new_work_dir(spark, "top_words")
    source = table_path(data_dir, "word_stream_in")
    return run_top_words(
        spark, source, f"{work_dir}/leaderboard", f"{work_dir}/checkpoint"
    )
