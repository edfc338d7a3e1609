"""Ordered delivery for batch handlers whose results depend on record order.

The handler sorts the records within each batch. This module enforces the order *across* batches:

- All available input is read at once, regardless of file layout or order. If it exceeds the batch
  size limit, it is split into ordered sub-batches (*loads*), and progress is saved after each.
- A high-water mark tracks the furthest position processed. Records that arrive behind it are never
  accepted implicitly. Depending on ``spark.keyloom.outOfOrder``, the job fails (``fail``, the
  default), quarantines them (``quarantine``) or processes them as they arrive (``accept``).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom import settings
from keyloom.functions.times import micros
from keyloom.operators.records import TIME_ORDER
from keyloom.plans.lineage import scratch_scope
from keyloom.plans.skew import lookup_join
from keyloom.sources.loads import with_load_no
from keyloom.sources.stored import StoredTable
from keyloom.sources.tables import SOURCE_FILE
from keyloom.streaming.runner import BatchHandler, run_stages, start_foreach_batch
from keyloom.streaming.state import state_path, open_state_table

_POLICIES = ("fail", "quarantine", "accept")
_MICROS = "unix_micros(ts)"


class OutOfOrderError(ValueError):
    """Records arrived behind some that a job has already processed."""


@dataclass(frozen=True)
class OrderingSpec:
    """The required record order within each group defined by the ``lanes`` columns.

    ``is_behind`` compares a record's position, ``place``, with the high-water mark. Sub-batches are
    ranges of ``number`` within each ``cut_by`` group. ``place`` and ``number`` are SQL expressions.
    """

    lanes: tuple[str, ...]
    place: str
    is_behind: Callable[[Column, Column], Column]
    number: str
    cut_by: tuple[str, ...] = ()


def offset_order(*source_cols: str) -> OrderingSpec:
    """Require offset order within each partition. ``source_cols`` identify the source topic."""
    group_cols = (*source_cols, "partition_id")
    return OrderingSpec(
        group_cols,
        "log_offset",
        lambda offset, max_offset: offset <= max_offset,
        "log_offset",
        group_cols,
    )


def time_order() -> OrderingSpec:
    """Require a global order by timestamp, then partition, then offset."""
    return OrderingSpec(
        (),
        f"struct({', '.join(TIME_ORDER)})",
        lambda pos, max_pos: pos <= max_pos,
        _MICROS,
    )


def rough_time_order(lateness: timedelta, *source_cols: str) -> OrderingSpec:
    """Require time order within each source, allowing records to be up to ``lateness`` late."""
    lateness_micros = micros(lateness)
    return OrderingSpec(
        source_cols, _MICROS, lambda ts, max_ts: ts < max_ts - lateness_micros, _MICROS
    )


def start_ordered_query(
    records: DataFrame, order: OrderingSpec, handler: BatchHandler, checkpoint: str
) -> StreamingQuery:
    """Start a query that passes an ``uncut`` stream to ``handler`` in the given order."""
    return start_foreach_batch(
        records, OrderedBatchHandler(records, order, handler, checkpoint), checkpoint
    )


def run_ordered_query(
    records: DataFrame, order: OrderingSpec, handler: BatchHandler, checkpoint: str
) -> None:
    """Start a query with :func:`start_ordered_query` and wait for it to terminate."""
    run_stages(
        records.sparkSession,
        lambda: start_ordered_query(records, order, handler, checkpoint),
    )


def quarantine(spark: SparkSession, checkpoint: str, schema: str) -> StoredTable:
    """Open a job's quarantine table of out-of-order records."""
    return StoredTable(spark, f"{checkpoint}/out_of_order", schema)


class OrderedBatchHandler:
    """Wraps a batch handler to enforce order across micro-batches and split oversized ones."""

    def __init__(
        self,
        records: DataFrame,
        order: OrderingSpec,
        handler: BatchHandler,
        checkpoint: str,
    ):
        spark = records.sparkSession
        schema = records.drop(SOURCE_FILE).schema.toNullable().toDDL()
        self._policy = spark.conf.get(settings.OUT_OF_ORDER, _POLICIES[0])
        if self._policy not in _POLICIES:
            raise ValueError(
                f"{settings.OUT_OF_ORDER} must be one of {', '.join(_POLICIES)}"
            )
        self._spark = spark
        self._order = order
        self._step = handler
        self._place = F.expr(order.place)
        self._lane = F.concat_ws("/", *order.lanes).alias("_lane")
        position_type = records.select(self._place).schema[0].dataType.simpleString()
        self._marks = open_state_table(
            spark,
            checkpoint,
            "marks",
            f"_lane string, _mark {position_type}, behind boolean, loads double",
        )
        self._quarantine = quarantine(spark, checkpoint, schema)
        self._progress = open_state_table(
            spark, checkpoint, "progress", "batch string, load_no int"
        )
        self._loads = StoredTable(
            spark,
            state_path(checkpoint, "loads"),
            f"{schema}, load_no int",
            folder_by="load_no",
            keep_history=False,
        )

    def __call__(self, batch: DataFrame, write_id: str) -> None:
        # Save the stats first so a replay splits the batch identically even if settings change.
        group_stats = self._marks.replace(
            self._survey(batch, write_id), write_id
        ).collect()
        num_sub_batches = math.ceil(round(sum(group.loads for group in group_stats), 6))
        batch = batch.drop(SOURCE_FILE)
        if self._policy != "accept" and any(group.behind for group in group_stats):
            batch = self._set_aside(batch, write_id)
        if num_sub_batches <= 1:
            self._step(batch, write_id)
        else:
            self._in_loads(batch, write_id, num_sub_batches)

    def _survey(self, batch: DataFrame, write_id: str) -> DataFrame:
        """Compute each group's new high-water mark, out-of-order flag and size in sub-batches."""
        positions = batch.select(self._lane, self._place.alias("place"))
        combined = positions.unionByName(
            self._marks.read(before=write_id), allowMissingColumns=True
        )
        return combined.groupBy("_lane").agg(
            F.greatest(F.max("place"), F.max("_mark")).alias("_mark"),
            self._order.is_behind(F.min("place"), F.max("_mark")).alias("behind"),
            (F.count("place") / self._records_per_load(batch)).alias("loads"),
        )

    def _records_per_load(self, batch: DataFrame) -> float:
        spark = self._spark
        target_records = settings.get_task_rows(
            spark
        ) * settings.get_shuffle_partitions(spark)
        max_records = int(
            spark.conf.get(
                settings.RECORDS_PER_BATCH, str(max(target_records, 1 << 24))
            )
        )
        if SOURCE_FILE not in batch.columns:
            return max_records
        num_records, num_files = batch.agg(
            F.count("*"), F.countDistinct(SOURCE_FILE)
        ).first()
        records_per_file = max(1, num_records) / max(1, num_files)
        return min(
            max_records,
            records_per_file * int(spark.conf.get(settings.FILES_PER_BATCH)),
        )

    def _set_aside(self, batch: DataFrame, write_id: str) -> DataFrame:
        high_water_marks = self._marks.read(before=write_id).select("_lane", "_mark")
        joined = lookup_join(
            batch.select("*", self._lane), high_water_marks, ["_lane"], "left"
        )
        is_out_of_order = self._order.is_behind(self._place, F.col("_mark")).eqNullSafe(
            True
        )
        if self._policy == "fail":
            raise OutOfOrderError(
                f"{joined.filter(is_out_of_order).count()} records arrived behind some that are already"
                f" processed; set {settings.OUT_OF_ORDER} to quarantine or accept to go on"
            )
        self._quarantine.append(joined.filter(is_out_of_order), write_id)
        return joined.filter(~is_out_of_order).select(batch.columns)

    def _in_loads(self, batch: DataFrame, write_id: str, num_sub_batches: int) -> None:
        if not self._loads.has(write_id):
            numbered = with_load_no(
                batch, self._order.cut_by, self._order.number, num_sub_batches
            )
            self._loads.replace(numbered.hint("rebalance", "load_no"), write_id)
        progress = self._progress.read().first()
        last_completed = (
            progress.load_no if progress and progress.batch == write_id else -1
        )
        for sub_batch_id, sub_batch in self._loads.read_folders():
            if int(sub_batch_id) > last_completed:
                with scratch_scope():
                    self._step(sub_batch.drop("load_no"), f"{write_id}.{sub_batch_id}")
                new_progress = self._spark.sql(
                    "SELECT ? AS batch, ? AS load_no", [write_id, sub_batch_id]
                )
                self._progress.replace(new_progress)
