"""Stream-stream interval joins with per-partition late data handling.

Spark's built-in stream-stream join drops late rows and evicts state using one global watermark. A
lagging partition would lose records that are on time relative to its own stream time, and the
records lost would depend on batch boundaries. This join tracks stream time per partition instead.

Both stateful operators take micro-batches produced by :func:`union_join_sides`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import micros
from keyloom.operators.joins import (
    count_new_pairs,
    keep_window_endpoints,
    interval_join,
    with_match_flag,
)
from keyloom.operators.records import named
from keyloom.operators.stream_time import is_late
from keyloom.plans.lineage import materialize
from keyloom.sources.stored import time_span
from keyloom.streaming.clock import StreamClock
from keyloom.streaming.state import open_state_table

_SIDE_AND_PARTITION = "is_left boolean, partition_id bigint"
_HAS_KEY_AND_VALUE = "key IS NOT NULL AND value IS NOT NULL"


def union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two inputs of text records keyed by the join key, tagging each with ``is_left``."""
    tagged_left = left.withColumn("is_left", F.lit(True))
    tagged_right = right.withColumn("is_left", F.lit(False))
    return named(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True), "key", "value"
    )


@dataclass(frozen=True)
class JoinBatch:
    """A micro-batch's ``new`` records and any buffered (``held``) records that may match them."""

    new: DataFrame
    held: DataFrame | None
    window: timedelta

    def pairs(self) -> DataFrame:
        """Return the joined pairs that include at least one new record.

        Each row has ``key, left_value, right_value`` and ``ts``, the later of the two timestamps.
        """
        if self.held is None:
            return self._join(self.new, self.new)
        new_left_pairs = self._join(self.new, self.held.unionByName(self.new))
        return new_left_pairs.unionByName(self._join(self.held, self.new))

    def earliest_pairs(self) -> DataFrame:
        """Return the earliest new pair's timestamp as ``first``, per ``left_value, right_value``."""
        new_records = materialize(keep_window_endpoints(self.new, self.window))
        buffered = (
            None if self.held is None else keep_window_endpoints(self.held, self.window)
        )
        grouped = (
            JoinBatch(new_records, buffered, self.window)
            .pairs()
            .groupBy("left_value", "right_value")
        )
        return grouped.agg(F.min("ts").alias("first"))

    def pair_counts(self) -> DataFrame:
        """Return the number of new ``pairs`` per ``left_value``."""
        records = self.new.withColumn("is_new", F.lit(True))
        if self.held is not None:
            records = records.unionByName(self.held.withColumn("is_new", F.lit(False)))
        return count_new_pairs(records, self.window).withColumnRenamed(
            "value", "left_value"
        )

    def _join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        left = left_df.filter("is_left").selectExpr(
            "key", "value AS left_value", "ts AS left_ts"
        )
        right = right_df.filter("NOT is_left").selectExpr(
            "key", "value AS right_value", "ts"
        )
        pairs = interval_join(left, right, "key", "left_ts", "ts", self.window)
        return pairs.withColumn("ts", F.greatest("left_ts", "ts")).drop("left_ts")


class StreamingIntervalJoin:
    """Buffers each record while the other side can still produce a match within ``window``.

    With ``partitions``, stream time is tracked per partition, and records more than ``lateness``
    behind it are dropped. A record is buffered until all partitions of the other side are more
    than ``window + lateness`` past it. This requires the left and right partition counts. If a
    count is ``None``, a new partition could appear at any time, so the other side is buffered
    indefinitely.

    ``idle_after`` bounds state retention. Records are not retained for any partition, seen or
    unseen, that lags its side's latest stream time by more than this. If such a partition later
    sends old records, they match only the records that are still buffered.

    Without ``partitions``, each side must be globally ordered by time, to within ``lateness``.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        window: timedelta,
        lateness: timedelta,
        partitions: tuple[int | None, int | None] | None = None,
        idle_after: timedelta | None = None,
    ):
        schema = "is_left boolean, key string, value string, ts timestamp"
        self.held = open_state_table(spark, checkpoint, "held", schema, "ts")
        clock_key_schema = _SIDE_AND_PARTITION if partitions else "is_left boolean"
        self._clock = StreamClock(spark, checkpoint, clock_key_schema)
        self._window = window
        self._lateness = lateness
        self._partitions = partitions
        self._idle_after = idle_after

    def admit(self, batch: DataFrame, write_id: str) -> JoinBatch:
        """Ingest a micro-batch, reading only the buffered records for its keys and time range."""
        new_records = batch
        if self._partitions:
            new_records = self._clock.stamp(batch, write_id).filter(
                ~is_late(self._lateness)
            )
        new_records = materialize(
            new_records.filter(_HAS_KEY_AND_VALUE).select(self.held.schema.names)
        )
        is_retained = self._may_meet_partner(self._clock.advance(batch, write_id))

        candidates = None
        if self.held.segments(before=write_id):
            was_retained = self._may_meet_partner(self._clock.before(write_id))
            self.held.compact(lambda df, is_full_compaction: df.filter(was_retained))
            in_time_range = F.col("ts").between(
                *time_span(new_records, "ts", micros(self._window))
            )
            buffered = self.held.read(
                before=write_id, matching=new_records.select("key").distinct()
            )
            candidates = materialize(buffered.filter(was_retained & in_time_range))
        self.held.append(new_records.filter(is_retained), write_id)
        return JoinBatch(new_records, candidates, self._window)

    def _may_meet_partner(self, stream_times: DataFrame) -> Column:
        retention = self._window + self._lateness
        return _may_meet_partner(
            stream_times, retention, self._partitions or (1, 1), self._idle_after
        )


class UnmatchedRecords:
    """Finds the unmatched records of an interval join without materializing the joined pairs.

    Each input must be ordered by time, to within ``lateness``. A record is buffered until the other
    input is more than ``window + lateness`` past it. It is then evicted, and emitted if unmatched.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        window: timedelta,
        lateness: timedelta,
    ):
        schema = (
            f"{_SIDE_AND_PARTITION}, log_offset bigint, ts timestamp,"
            " key string, value string, settled boolean"
        )
        self.waiting = open_state_table(spark, checkpoint, "waiting", schema)
        self._clock = StreamClock(spark, checkpoint, "is_left boolean")
        self._window = window
        self._lateness = lateness

    def expired(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Ingest a micro-batch and return the records that expired without a match."""
        new_records = batch.filter(_HAS_KEY_AND_VALUE).withColumn(
            "settled", F.lit(False)
        )
        candidates = new_records.unionByName(self.waiting.read(before=write_id))
        flagged = with_match_flag(candidates, "key", "is_left", self._window)
        flagged = flagged.withColumn("settled", F.col("settled") | F.col("has_partner"))

        stream_times = self._clock.advance(batch, write_id)
        is_retained = _may_meet_partner(stream_times, self._window + self._lateness)
        retained_or_unmatched = materialize(
            flagged.filter(is_retained | ~F.col("settled"))
        )
        self.waiting.replace(retained_or_unmatched.filter(is_retained), write_id)
        return retained_or_unmatched.filter(~is_retained)

    def give_up(self, emit: Callable[[DataFrame, str], None]) -> None:
        """Flush the remaining unmatched records to ``emit`` once, at the end of the input."""
        if segments := self.waiting.segments():
            write_id = f"after-{segments[-1].number}"
            buffered = self.waiting.read()
            emit(buffered.filter("NOT settled"), write_id)
            self.waiting.replace(buffered.withColumn("settled", F.lit(True)), write_id)


def _may_meet_partner(
    stream_times: DataFrame,
    retention: timedelta,
    partition_counts: tuple[int | None, int | None] = (1, 1),
    idle_after: timedelta | None = None,
) -> Column:
    """Build a predicate for records that can still be matched.

    It holds until the other side's slowest partition is more than ``retention`` past the record.
    """
    ts_micros = F.unix_micros("stream_ts")
    side_stats = stream_times.groupBy("is_left").agg(
        F.min(ts_micros), F.max(ts_micros), F.count("*")
    )
    is_expired = F.lit(False)
    for is_left, min_ts, max_ts, num_seen in side_stats.collect():
        side, num_declared = (
            ("left", partition_counts[0]) if is_left else ("right", partition_counts[1])
        )
        if num_declared is not None and num_seen > num_declared:
            raise ValueError(
                f"the {side} input has {num_seen} partitions, but {num_declared} are declared"
            )
        lower_bounds = [min_ts] if num_seen == num_declared else []
        if idle_after is not None:
            lower_bounds.append(max_ts - micros(idle_after))
        if lower_bounds:
            is_before_cutoff = F.col("ts") < F.timestamp_micros(
                F.lit(max(lower_bounds) - micros(retention))
            )
            is_expired |= (F.col("is_left") != is_left) & is_before_cutoff
    return ~is_expired
