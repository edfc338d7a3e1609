"""Skew-tolerant running aggregates over ordered groups.

A window function processes an entire group in one task. This module range-partitions skewed
groups into blocks, using sampled split points. The window is evaluated per block and then
combined with a *carry*: the aggregate of all preceding (or following) blocks. The result is
identical to that of a plain window, which is used directly when no group is skewed.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyloom import settings
from keyloom.plans.lineage import materialize
from keyloom.plans.search import with_upper_bound_index
from keyloom.plans.skew import (
    SkewedGroup,
    find_skewed_groups,
    skewed_group_filter,
    to_sortable_value,
)

BLOCK_COLUMN = "_block"

# Split points are embedded in the query plan as a literal, which is sent to every task.
_MAX_SPLIT_POINTS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the non-null values preceding or following each row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    with_own_row: bool = False
    ahead: bool = False


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(own: Column, carry: Column) -> Column:
    return F.coalesce(own + carry, own, carry)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(value, F.sum, _null_safe_add, with_own_row=True)


def row_no() -> RunningAggregate:
    """Return the one-based row number within the group."""
    return running_sum(F.lit(1))


def rows_left() -> RunningAggregate:
    """Return the number of rows from the current row to the end of its group, inclusive."""
    return RunningAggregate(
        F.lit(1), F.sum, _null_safe_add, with_own_row=True, ahead=True
    )


def sum_after(value: Column | str) -> RunningAggregate:
    """Return the sum over all following rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over all preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over all following rows."""
    return RunningAggregate(value, F.min, F.least, ahead=True)


def max_after(value: Column | str) -> RunningAggregate:
    """Return the maximum over all following rows."""
    return RunningAggregate(value, F.max, F.greatest, ahead=True)


def latest(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(value, _last_non_null, F.coalesce, with_own_row=True)


def previous(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null, F.coalesce)


def following(value: Column | str) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(value, _last_non_null, F.coalesce, ahead=True)


class OrderedGroups:
    """A range partitioning of a DataFrame's skewed groups into blocks.

    The split points apply to any derived DataFrame that preserves the key and order columns, so
    they can be sampled once from a source that is cheap to read. Those columns must not be null.

    ``rate`` and ``least_rows`` are passed to :func:`keyloom.plans.skew.find_skewed_groups`. Blocks
    are hash-partitioned across tasks, so ``blocks_per_share`` defaults high to balance the load.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        rate: float = 1.0,
        least_rows: int | None = None,
        blocks_per_share: int = 16,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._heavy = find_skewed_groups(
            rows, keys, order, rate=rate, least_rows=least_rows
        )
        self._cuts = _choose_split_points(self._heavy, blocks_per_share)

    @property
    def block_count(self) -> int:
        """The maximum number of blocks in a skewed group."""
        return len(self._cuts) + 1

    def is_heavy(self, rows: DataFrame) -> Column:
        """Return a predicate that matches every multi-block group, and never a partial group."""
        return skewed_group_filter(rows, self.keys, self._heavy)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's block index: non-decreasing within a group, and 0 for non-skewed groups."""
        if not self._cuts:
            return rows.withColumn(BLOCK_COLUMN, F.lit(0))
        if len(self._cuts[0]) == 1:
            sort_key = to_sortable_value(rows, self.order[0])
            split_points = [point[0] for point in self._cuts]
        else:
            sort_key = F.struct(
                *(to_sortable_value(rows, name).alias(name) for name in self.order)
            )
            split_points = [dict(zip(self.order, point)) for point in self._cuts]
        rows = rows.withColumn("_place", F.when(self.is_heavy(rows), sort_key))
        array_type = ArrayType(rows.schema["_place"].dataType)
        rows = rows.withColumn(
            "_cuts", F.from_json(F.lit(json.dumps(split_points)), array_type)
        )
        return with_upper_bound_index(
            rows, BLOCK_COLUMN, "_cuts", "_place", len(split_points)
        ).drop("_cuts", "_place")

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows before a scan, assuming the key and order columns identify a row.

        Without skew, no row has many duplicates, so the scan's own shuffle can be reused.
        """
        if self._heavy:
            return rows.distinct()
        return rows.repartition(*self.keys).dropDuplicates([*self.keys, *self.order])

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if a scan would otherwise compute it twice."""
        return materialize(rows) if self._cuts else rows

    def scan(
        self,
        rows: DataFrame,
        *,
        within: Sequence[str] = (),
        ties: Sequence[str] = (),
        **outputs: RunningAggregate,
    ) -> DataFrame:
        """Add a column for each running aggregate in ``outputs``.

        ``within`` lists additional grouping keys, and ``ties`` lists tie-breaking sort columns.
        These columns may contain nulls.
        """
        order = [*self.order, *ties]
        if not self._cuts:
            return rows.withColumns(
                _build_window_columns(outputs, [*self.keys, *within], order)
            )

        blocks, keys = self.label(rows), self.keys
        if within:
            # A struct join key matches even with null fields, and the join reuses the window's shuffle.
            blocks = blocks.withColumn("_within", F.struct(*within))
            keys = [*keys, "_within"]
        carries = _compute_block_carries(
            blocks.filter(self.is_heavy(rows)), outputs, keys, order
        )
        combined_cols = {
            name: agg.combine(F.col(name), F.col(f"_carry_{name}"))
            for name, agg in outputs.items()
        }
        # An explicit partition count stops AQE from coalescing blocks that compress well.
        return (
            blocks.repartition(
                settings.get_shuffle_partitions(rows.sparkSession), *keys, BLOCK_COLUMN
            )
            .withColumns(_build_window_columns(outputs, [*keys, BLOCK_COLUMN], order))
            .join(carries, [*keys, BLOCK_COLUMN], "left")
            .withColumns(combined_cols)
            .select(*dict.fromkeys([*rows.columns, *outputs]))
        )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to a DataFrame that is cheap to read; see :meth:`OrderedGroups.scan`."""
    return OrderedGroups(rows, keys, order).scan(rows, **outputs)


def _choose_split_points(
    skewed_groups: list[SkewedGroup], blocks_per_share: int
) -> list[tuple]:
    """Scan the sorted samples and split wherever any group's block reaches the target size.

    Uses only the first order column, which is much cheaper to compare, unless it has too many ties.
    """
    if not skewed_groups:
        return []
    samples = sorted(
        (sort_key, group_id)
        for group_id, group in enumerate(skewed_groups)
        for sort_key in group.sample
    )
    target_size = len(samples) / min(
        blocks_per_share * sum(group.shares for group in skewed_groups),
        _MAX_SPLIT_POINTS,
    )
    if max(
        Counter((sort_key[0], group_id) for sort_key, group_id in samples).values()
    ) <= max(target_size, 1):
        samples = [(sort_key[:1], group_id) for sort_key, group_id in samples]
    split_points, block_sizes = [], Counter()
    for sort_key, group_id in samples:
        if block_sizes[group_id] >= target_size and sort_key not in split_points[-1:]:
            split_points.append(sort_key)
            block_sizes.clear()
        block_sizes[group_id] += 1
    return split_points


def _build_window_spec(
    keys: list[str], order: list[str], descending: bool, with_own_row: bool
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    window = Window.partitionBy(keys).orderBy([direction(name) for name in order])
    return window.rowsBetween(Window.unboundedPreceding, 0 if with_own_row else -1)


def _build_window_columns(
    outputs: dict[str, RunningAggregate], keys: list[str], order: list[str]
) -> dict[str, Column]:
    return {
        name: agg.aggregate(agg.value).over(
            _build_window_spec(keys, order, agg.ahead, agg.with_own_row)
        )
        for name, agg in outputs.items()
    }


def _compute_block_carries(
    blocks: DataFrame,
    outputs: dict[str, RunningAggregate],
    keys: list[str],
    order: list[str],
) -> DataFrame:
    totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *(
            _block_total(agg, order).alias(f"_carry_{name}")
            for name, agg in outputs.items()
        )
    )
    return totals.withColumns(
        {
            f"_carry_{name}": agg.aggregate(f"_carry_{name}").over(
                _build_window_spec(keys, [BLOCK_COLUMN], agg.ahead, with_own_row=False)
            )
            for name, agg in outputs.items()
        }
    )


def _block_total(agg: RunningAggregate, order: list[str]) -> Column:
    if agg.aggregate is not _last_non_null:
        return agg.aggregate(agg.value)
    min_or_max_by = F.min_by if agg.ahead else F.max_by
    return min_or_max_by(agg.value, F.when(F.isnotnull(agg.value), F.struct(*order)))
