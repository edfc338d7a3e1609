"""Incrementally updated Parquet tables with idempotent writes.

A table is a directory of immutable *segments*, one per write. Each segment is written to a hidden
staging directory and committed by renaming it, so readers never see partial writes. The segment
name includes the caller's *write ID*, so duplicate writes are detected and skipped. Like a
streaming checkpoint, a table requires atomic renames and a single writer at a time.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom import settings
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import lookup_join
from keyloom.sources.files import Folder, OwnFolder
from keyloom.sources.tables import empty_table, write_parquet

SEGMENT_NO = "_segment_no"
DELETED = "_deleted"
COMPACT_AFTER = 8

# Segments up to this size are not worth pruning on read or excluding from compaction.
SMALL_BYTES = 1 << 20

# Parquet only checks pages against individual IN-list values for lists up to this length.
_VALUES_PER_LIST = 10
_MAX_PUSHDOWN_VALUES = 500

# Use sort aggregation for rows already sorted by key, to avoid building hash tables.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}


@dataclass(frozen=True)
class Segment:
    """A committed write, which supersedes earlier segments numbered ``since`` or higher."""

    number: int
    since: int
    write_id: str

    @classmethod
    def parse(cls, name: str) -> Segment:
        """Parse a segment from its directory name."""
        number, kind, write_id = name.removeprefix("segment=").split("-", 2)
        since = {"whole": 0, "added": number}.get(kind, kind.removeprefix("since"))
        return cls(int(number), int(since), unquote(write_id))

    @property
    def name(self) -> str:
        """The segment's directory name, which sorts in write order."""
        kind = {0: "whole", self.number: "added"}.get(self.since, f"since{self.since}")
        return f"segment={self.number:010d}-{kind}-{quote(self.write_id, safe='')}"


class StoredTable:
    """A table that supports appends and overwrites.

    With ``folder_by``, each segment is partitioned into ``by_<column>=<value>`` subdirectories to
    allow partition pruning. With ``sorted_by``, files are sorted by those columns so that Parquet
    can skip pages when filtering on the first one.

    If ``keep_history`` is false, segments written by this instance are deleted, along with their
    write IDs, once they are :meth:`obsolete`. This suits streaming state, where only the last
    write is ever retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folder_by: str | None = None,
        *,
        sorted_by: Sequence[str] = (),
        keep_history: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._folder_by = folder_by
        self._sorted_by = list(sorted_by)
        self._keep_history = keep_history
        self._removable: dict[int, OwnFolder] = {}

    def segments(self, before: str | None = None) -> list[Segment]:
        """List committed segments, oldest first, up to but excluding the write ID ``before``."""
        names = Folder(self.spark, self.path).children()
        committed = [
            Segment.parse(name) for name in names if name.startswith("segment=")
        ]
        return list(takewhile(lambda segment: segment.write_id != before, committed))

    def live_segments(self, before: str | None = None) -> list[Segment]:
        """List the segments that have not been superseded."""
        return _get_live_segments(self.segments(before))

    def obsolete(self) -> list[Segment]:
        """List the segments that were superseded before the last overwrite or compaction."""
        committed = self.segments()
        last_rewrite = max(
            (
                i
                for i, segment in enumerate(committed)
                if segment.since < segment.number
            ),
            default=0,
        )
        retained = set(_get_live_segments(committed[:last_rewrite]))
        return [
            segment for segment in committed[:last_rewrite] if segment not in retained
        ]

    def has(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed."""
        return any(segment.write_id == write_id for segment in self.segments())

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on that DataFrame's columns.

        A step that may be replayed passes its own write ID as ``before`` to read the snapshot
        preceding that write, whether or not an earlier attempt committed it.
        """
        return self.read_numbered(self.live_segments(before), matching).drop(SEGMENT_NO)

    def read_numbered(
        self, segments: Sequence[Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the given segments, adding a segment number column."""
        if not segments:
            return empty_table(self.spark, self.schema).withColumn(SEGMENT_NO, F.lit(0))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        rows = reader.parquet(*(f"{self.path}/{segment.name}" for segment in segments))
        segment_no = F.lit(0)
        if "segment" in rows.columns:
            segment_no = F.substring_index("segment", "-", 1).cast("bigint")
        rows = rows.select(*self.schema.names, segment_no.alias(SEGMENT_NO))
        if matching is None:
            return rows
        pruned_df = rows.filter(self._page_filter(segments, matching))
        return lookup_join(pruned_df, matching, matching.columns, "left_semi").select(
            rows.columns
        )

    def read_folders(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield ``(value, rows)`` for each partition of the last segment, shortest value first."""
        segment_path = f"{self.path}/{self.segments()[-1].name}"
        for name in sorted(Folder(self.spark, segment_path).children(), key=len):
            if name.startswith("by_"):
                rows = self.spark.read.schema(self.schema).parquet(
                    f"{segment_path}/{name}"
                )
                yield name.partition("=")[2], rows

    def unknown(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        before: str | None = None,
        time: str | None = None,
    ) -> DataFrame:
        """Return the input rows whose keys are not in the table (an anti join).

        The table is filtered to the input keys before the shuffle. If rows with equal keys share
        a timestamp, pass that column as ``time`` to scan only files in the input's time range.
        """
        if not self.segments(before):
            return rows
        rows = materialize(rows)
        existing_df = self.read(before, rows.select(*keys))
        if time is not None:
            existing_df = existing_df.filter(
                F.col(time).between(*time_span(rows, time))
            )
        return rows.join(existing_df, list(keys), "left_anti")

    def append(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append rows unless ``write_id`` is already committed, and return them as stored."""
        return self._write(rows, write_id)

    def replace(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._write(rows, write_id, since=0)

    def compact(
        self,
        rewrite: Callable[
            [DataFrame, bool], DataFrame
        ] = lambda rows, is_full_table: rows,
    ) -> None:
        """Compact small segments into one once enough accumulate, skipping much larger ones.

        A row is therefore rewritten only when its segment grows by half. ``rewrite`` receives the
        rows with their segment numbers, and a flag for whether they cover the full table.
        """
        live = self.live_segments()
        candidates = []
        total_size = 0
        while len(live) + len(candidates) >= COMPACT_AFTER and live:
            segment_size = self._size(live[-1])
            if candidates and segment_size > max(2 * total_size, SMALL_BYTES):
                break
            candidates = [live.pop(), *candidates]
            total_size = total_size + segment_size
        if len(candidates) >= COMPACT_AFTER:
            rows = rewrite(self.read_numbered(candidates), not live)
            sort_cols = self._sorted_by
            rows = (
                rows.repartitionByRange(*sort_cols)
                if sort_cols
                else rows.hint("rebalance")
            )
            self._write(rows, None, since=live[-1].number + 1 if live else 0)

    def _size(self, segment: Segment) -> int:
        return Folder(self.spark, f"{self.path}/{segment.name}").size()

    def _page_filter(self, segments: Sequence[Segment], matching: DataFrame) -> Column:
        """Build a pushdown filter on the first sort column if ``matching`` has few values."""
        column = next(
            (name for name in self._sorted_by[:1] if name in matching.columns), None
        )
        if column is None or sum(map(self._size, segments)) <= SMALL_BYTES:
            return F.lit(True)
        values_df = (
            matching.select(column).dropna().distinct().limit(_MAX_PUSHDOWN_VALUES + 1)
        )
        values = values_df.toArrow()[column].to_pylist()
        if len(values) > _MAX_PUSHDOWN_VALUES:
            return F.lit(True)
        chunk_starts = range(0, len(values), _VALUES_PER_LIST)
        predicates = (
            F.col(column).isin(values[i : i + _VALUES_PER_LIST]) for i in chunk_starts
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def _write(
        self, rows: DataFrame, write_id: str | None, since: int | None = None
    ) -> DataFrame:
        committed = self.segments()
        segment = next(
            (segment for segment in committed if segment.write_id == write_id), None
        )
        if segment is None:
            segment_no = committed[-1].number + 1 if committed else 1
            since = segment_no if since is None else since
            segment = Segment(segment_no, since, write_id or uuid.uuid4().hex)
            staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
            folder = OwnFolder(self.spark, staging_path)
            self._save(rows, staging_path)
            folder.rename_to(Folder(self.spark, f"{self.path}/{segment.name}"))
            if not self._keep_history:
                self._removable[segment_no] = folder
                for obsolete_segment in self.obsolete() if since < segment_no else ():
                    if obsolete_segment.number in self._removable:
                        self._removable.pop(obsolete_segment.number).remove()
        return self.read_numbered([segment]).drop(SEGMENT_NO)

    def _save(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self._sorted_by:
            rows = rows.sortWithinPartitions(self._sorted_by)
        if self._folder_by is None:
            write_parquet(rows, path)
        else:
            partition_col = f"by_{self._folder_by}"
            output_df = rows.withColumn(
                partition_col, _partition_folder_value(F.col(self._folder_by))
            )
            write_parquet(output_df, path, partition_col)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each write stores only the changed rows, sorted by key, and reads return the latest version of
    each key. Recent versions are compacted into one segment every few writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        keep_history: bool = True,
    ):
        self.keys = list(keys)
        self._versions = StoredTable(
            spark,
            path,
            f"{schema}, {DELETED} boolean",
            sorted_by=keys,
            keep_history=keep_history,
        )

    def write_ids(self) -> list[str]:
        """List the committed write IDs, oldest first."""
        return [segment.write_id for segment in self._versions.segments()]

    def has(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed."""
        return self._versions.has(write_id)

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, as in :meth:`StoredTable.read`; ``matching`` holds key columns."""
        segments = self._versions.live_segments(before)
        rows = self._versions.read_numbered(segments, matching)
        rows = (
            self._newest(rows, True)
            if len(segments) > 1
            else rows.filter(~F.col(DELETED))
        )
        return rows.drop(DELETED, SEGMENT_NO)

    def upsert(
        self, rows: DataFrame, write_id: str, delete: Column | None = None
    ) -> DataFrame:
        """Upsert rows, deleting the keys of those that match the ``delete`` condition.

        The write is skipped if ``write_id`` is already committed. Returns the rows as stored.
        """
        if not self.has(write_id):
            self._versions.compact(self._newest)
        flagged_df = rows.withColumn(
            DELETED, F.lit(False) if delete is None else delete
        )
        return (
            self._versions.append(flagged_df, write_id)
            .filter(~F.col(DELETED))
            .drop(DELETED)
        )

    def merge(self, changes: DataFrame, write_id: str, **combine: Column) -> DataFrame:
        """Aggregate each change with the existing row for its key, if any, and upsert the result.

        ``changes`` has one row per key. ``combine`` maps every non-key column to an aggregate.
        """
        committed_ids = self.write_ids()
        if not committed_ids or write_id in committed_ids:
            return self.upsert(changes, write_id)
        observation = Observation()
        changes = materialize(changes.observe(observation, F.count("*").alias("rows")))
        if observation.get["rows"] <= settings.broadcast_rows(changes.sparkSession):
            combined_df = changes.unionByName(
                self.read(matching=changes.select(self.keys))
            )
        else:
            combined_df = self._with_current_rows(changes)
        aggregates = [aggregate.alias(name) for name, aggregate in combine.items()]
        with settings.overridden(changes.sparkSession, _SORT_AGGREGATE_CONF):
            return self.upsert(
                combined_df.groupBy(self.keys).agg(*aggregates), write_id
            )

    def _with_current_rows(self, changes: DataFrame) -> DataFrame:
        """Union changes with their keys' current rows, using one scan of each and one shuffle.

        Each key has at most one version per segment, so there is no skew. As in a join, null keys
        never match.
        """
        versions_df = self._versions.read_numbered(self._versions.live_segments())
        has_key = reduce(operator.and_, (F.col(key).isNotNull() for key in self.keys))
        pending_df = changes.withColumns(
            {DELETED: F.lit(False), SEGMENT_NO: F.lit(None)}
        )
        is_change = F.col(SEGMENT_NO).isNull()
        version_window = Window.partitionBy(self.keys).orderBy(
            F.desc_nulls_first(SEGMENT_NO)
        )
        return (
            pending_df.unionByName(versions_df.filter(has_key))
            .withColumn("_follows_change", F.lag(is_change).over(version_window))
            .filter((is_change | F.col("_follows_change")) & ~F.col(DELETED))
            .select(changes.columns)
        )

    def _newest(self, versions_df: DataFrame, is_full_table: bool) -> DataFrame:
        """Return the latest version per key, keeping tombstones while older segments remain."""
        version_window = Window.partitionBy(self.keys).orderBy(F.desc(SEGMENT_NO))
        latest_df = versions_df.withColumn(
            "_age", F.row_number().over(version_window)
        ).filter("_age = 1")
        return latest_df.filter(~(F.col(DELETED) & is_full_table)).drop("_age")


def time_span(
    rows: DataFrame, column: str, margin_micros: int = 0
) -> tuple[Column, Column]:
    """Return the min and max timestamps, padded by the margin, as literals for file skipping."""
    epoch_micros = F.unix_micros(column)
    bounds = rows.agg(
        F.min(epoch_micros) - margin_micros, F.max(epoch_micros) + margin_micros
    ).first()
    return tuple(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``rows`` and return them as stored."""
    return StoredTable(rows.sparkSession, path, rows.schema.toDDL()).replace(rows)


def _get_live_segments(segments: Sequence[Segment]) -> list[Segment]:
    live: list[Segment] = []
    for segment in segments:
        while live and live[-1].number >= segment.since:
            live.pop()
        live.append(segment)
    return live


def _partition_folder_value(value: Column) -> Column:
    """Return the value if it is a safe directory name, otherwise its SHA-256 hash."""
    text = value.cast("string")
    return F.when(text.rlike(r"\A[\w.-]{1,200}\z"), text).otherwise(F.sha2(text, 256))
