"""Periodic snapshots that emit the full state of an aggregate at every *tick*.

Records are never expanded per tick. Each record is counted once, at the first tick that covers
it, and the totals are then forward-filled, so the cost scales with input size plus output size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.times import slot
from keyloom.operators.lists import lists_as_of, max_list_size
from keyloom.operators.records import position
from keyloom.operators.stream_time import resume_stream_time
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import OrderedGroups, max_before, row_no, scan
from keyloom.plans.search import with_upper_bound_index
from keyloom.plans.skew import LookupTable, broadcast_if_small, explode_range


@dataclass(frozen=True)
class CountSnapshots:
    """The result of :func:`count_snapshots`.

    ``snapshots`` holds ``partition_id, tick_ts, item, item_count``. The state updates are
    ``increases`` (``partition_id, item, item_count``, including counts not yet emitted) and
    ``times`` (``partition_id, ts``, including each partition's maximum input timestamp).
    """

    snapshots: DataFrame
    increases: DataFrame
    times: DataFrame


def count_snapshots(
    records: DataFrame,
    items: Column,
    interval: timedelta,
    initial_times: DataFrame | None = None,
    load_initial_totals: Callable[[DataFrame], DataFrame] | None = None,
) -> CountSnapshots:
    """Count the elements of each record's ``items`` array by partition, with periodic snapshots.

    A tick fires after a partition's first record, and after each record that advances its stream
    time to a later interval. ``initial_times`` and ``load_initial_totals`` provide the state from
    earlier input. The loader is passed the partitions that have ticks, so no others are read.
    """
    first_arrivals = materialize(
        records.groupBy("partition_id", slot("ts", interval).alias("slot")).agg(
            F.min("log_offset").alias("log_offset"),
            F.min_by("ts", "log_offset").alias("tick_ts"),
            F.max("ts").alias("ts"),
        )
    )
    ticks = LookupTable.stored(
        _partition_ticks(first_arrivals.drop("ts"), interval, initial_times)
    )
    occurrences = _with_covering_tick(records, ticks).select(
        "partition_id",
        "tick_no",
        F.explode(items).alias("item"),
        F.lit(1).alias("item_count"),
    )
    total_count = F.sum("item_count").alias("item_count")
    deltas = materialize(
        occurrences.groupBy("partition_id", "item", "tick_no").agg(total_count)
    )
    snapshot_deltas = deltas.filter("tick_no IS NOT NULL")
    if load_initial_totals is not None and ticks.size:
        initial_totals = load_initial_totals(
            ticks.rows.filter("tick_no = 1").select("partition_id")
        )
        snapshot_deltas = snapshot_deltas.unionByName(
            initial_totals.withColumn("tick_no", F.lit(1))
        )
    return CountSnapshots(
        snapshots=_forward_fill_totals(snapshot_deltas, ticks),
        increases=deltas.groupBy("partition_id", "item").agg(total_count),
        times=first_arrivals.select("partition_id", "ts"),
    )


def time_order_ticks(
    records: DataFrame, interval: timedelta, after_slot: int | None = None
) -> DataFrame:
    """Return ``slot, tick_no, tick`` for the first record of each interval in event-time order."""
    first_positions = records.groupBy(slot("ts", interval).alias("slot")).agg(
        F.min(position()).alias("tick")
    )
    if after_slot is not None:
        first_positions = first_positions.filter(F.col("slot") > after_slot)
    return scan(materialize(first_positions), [], ["slot"], tick_no=row_no())


def list_snapshots(lists: DataFrame, key_col: str, ticks: DataFrame) -> DataFrame:
    """Return each collected list as of every tick, as ``tick_ts``, the key and ``values``."""
    lists = materialize(lists)
    exploded = explode_range(
        lists, [key_col], "tick_no", F.lit(1), F.lit(ticks.count()), chunk=32
    )
    non_empty = exploded.join(broadcast_if_small(ticks), "tick_no").filter(
        "firsts[0] <= tick"
    )
    snapshots = lists_as_of(non_empty, "tick", max_list_size(lists))
    return snapshots.select(F.col("tick.ts").alias("tick_ts"), key_col, "values")


def _partition_ticks(
    first_arrivals: DataFrame, interval: timedelta, initial_times: DataFrame | None
) -> DataFrame:
    """Find and number each partition's ticks in offset order.

    Only the first record to arrive for an interval can trigger a tick, so only those are sorted.
    """
    partitions = OrderedGroups(first_arrivals, ["partition_id"], ["log_offset"])
    with_stream_ts = partitions.scan(first_arrivals, stream_ts=max_before("tick_ts"))
    if initial_times is not None:
        with_stream_ts = resume_stream_time(
            with_stream_ts, ["partition_id"], initial_times
        )
    ticks = with_stream_ts.filter(
        F.isnull("stream_ts") | (F.col("slot") > slot("stream_ts", interval))
    )
    return partitions.scan(
        partitions.settle(ticks.drop("slot", "stream_ts")), tick_no=row_no()
    )


def _with_covering_tick(records: DataFrame, ticks: LookupTable) -> DataFrame:
    """Add the ``tick_no`` of the first tick at or after each record, or null if there is none.

    Uses a binary search over the partition's tick offsets (at most one per time interval). This
    avoids sorting the records, and also avoids a shuffle when the ticks can be broadcast.
    """
    offsets = ticks.rows.groupBy("partition_id").agg(
        F.sort_array(F.collect_list("log_offset")).alias("_ticks")
    )
    joined = LookupTable(offsets, ticks.size).join(records, ["partition_id"], "left")
    indexed = with_upper_bound_index(
        joined, "_passed", "_ticks", "log_offset - 1", ticks.size
    )
    return indexed.withColumn(
        "tick_no", F.expr("if(_passed < size(_ticks), _passed + 1, NULL)")
    )


def _forward_fill_totals(deltas: DataFrame, ticks: LookupTable) -> DataFrame:
    """Compute each item's running total and forward-fill it across ticks with no delta."""
    maybe_broadcast = F.broadcast if ticks.is_small else lambda df: df
    item_window = Window.partitionBy("partition_id", "item").orderBy("tick_no")
    last_ticks = ticks.rows.groupBy("partition_id").agg(
        F.max("tick_no").alias("last_tick")
    )
    totals = deltas.join(maybe_broadcast(last_ticks), "partition_id").select(
        "partition_id",
        "item",
        F.sum("item_count").over(item_window).alias("item_count"),
        F.col("tick_no").alias("since"),
        F.coalesce(F.lead("tick_no").over(item_window) - 1, "last_tick").alias("until"),
    )
    exploded = explode_range(
        totals, ["partition_id", "item"], "tick_no", F.col("since"), F.col("until")
    )
    with_tick_ts = exploded.join(
        maybe_broadcast(ticks.rows), ["partition_id", "tick_no"]
    )
    return with_tick_ts.select("partition_id", "tick_ts", "item", "item_count")
