"""Streaming result tables, and state tables stored under the query's checkpoint.

A stream only ever replays its last write, so these tables drop old versions as it runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.sources.stored import SEGMENT_NO, KeyedTable, StoredTable


class RunningAggregates:
    """Per-key sums, minima or maxima that micro-batches append to without reading existing state.

    ``agg_exprs`` maps each non-key column to an aggregate expression. Partial aggregates are merged
    on read or during compaction. Unlike Spark's state store, this supports lookups by the first key
    column alone and updates from a batch handler that needs several shuffles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        agg_exprs: Mapping[str, Column],
    ):
        self.keys = [
            name for name in StructType.fromDDL(schema).names if name not in agg_exprs
        ]
        self._aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
        self._parts = StoredTable(
            spark, path, schema, sorted_by=self.keys, keep_history=False
        )

    def add(self, df: DataFrame, write_id: str) -> DataFrame:
        """Append one row per key unless ``write_id`` is already committed. Return the stored rows."""
        self._parts.compact(
            lambda partials, is_full_compaction: self._combined(partials)
        )
        return self._parts.append(df, write_id)

    def add_to_groups(self, df: DataFrame, write_id: str) -> DataFrame:
        """Append rows and return all aggregates that match them on the first key column."""
        added = self.add(df, write_id)
        if not self._parts.segments(before=write_id):
            return added
        return self.read(matching=added.select(self.keys[0]).distinct())

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read merged aggregates, as in :meth:`StoredTable.read`. ``matching`` holds key columns."""
        segments = self._parts.live_segments(before)
        partials = self._parts.read_numbered(segments, matching).drop(SEGMENT_NO)
        return (
            self._combined(partials).select(partials.columns)
            if len(segments) > 1
            else partials
        )

    def spread_over(self, num_partitions: int) -> None:
        """Repartition any stored aggregates by key and rewrite them as ``num_partitions`` files."""
        if self._parts.segments():
            self._parts.replace(self.read().repartition(num_partitions, *self.keys))

    def _combined(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(self.keys).agg(*self._aggregates)


def state_path(checkpoint: str, name: str) -> str:
    """Return the path of the named state table under a job's checkpoint."""
    return f"{checkpoint}/tables/{name}"


def open_state_table(
    spark: SparkSession, checkpoint: str, name: str, schema: str, *sorted_by: str
) -> StoredTable:
    """Open an append-or-overwrite state table, optimized for lookups by the first sort column."""
    path = state_path(checkpoint, name)
    return StoredTable(spark, path, schema, sorted_by=sorted_by, keep_history=False)


def open_keyed_state(
    spark: SparkSession, checkpoint: str, name: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a state table with one row per key."""
    return open_result_table(spark, state_path(checkpoint, name), schema, keys)


def open_result_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a result table with one row per key."""
    return KeyedTable(spark, path, schema, keys, keep_history=False)
