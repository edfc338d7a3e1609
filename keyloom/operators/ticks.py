"""Stateful per-partition processing in offset order, with a periodic stream-time callback.

The callback can access a partition's entire state store, so the store must fit in one task's
memory. Each partition's records are streamed through Python sequentially in Arrow batches. For
logic that only needs per-key state, :class:`keyloom.operators.processors.Processor` scales better.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.times import micros
from keyloom.operators.processors import ProcessorResult, Record
from keyloom.plans.lineage import materialize
from keyloom.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

Store = dict[str, dict[str, Any]]

_ROWS_PER_BATCH = 10_000


class TickingProcessor(ABC):
    """Base class for processors with one named, string-keyed state store per partition.

    Both schemas are DDL strings. Failed tasks may be retried, so the methods should have no side
    effects beyond updating the store.
    """

    store_name: str
    entry_schema: str
    output_schema: str

    @abstractmethod
    def process(self, record: Record, store: Store) -> Iterable[tuple] | None:
        """Process a record, whose key may be null, and return or yield any output rows."""

    @abstractmethod
    def on_tick(self, stream_micros: int, store: Store) -> Iterable[tuple] | None:
        """Handle a tick: read, update or delete entries, and return or yield any output rows."""


def store_schema(processor: TickingProcessor) -> str:
    """Return the DDL schema for persisted state stores.

    Each partition has one row per entry, plus a row with a null key that holds its stream time.
    """
    entry_type = StructType.fromDDL(processor.entry_schema).simpleString()
    return (
        f"partition_id bigint, stream_micros bigint, msg_key string, entry {entry_type}"
    )


def process_partitions(
    records: DataFrame,
    processor: TickingProcessor,
    interval: timedelta,
    stores: DataFrame,
) -> ProcessorResult:
    """Process each partition's records in offset order, resuming from the saved ``stores``.

    A tick fires after a partition's first record, and after each record that advances its stream
    time to a later interval. Output rows are prefixed with ``partition_id`` and ``tick_ts`` (the
    stream time). The returned states hold the final contents of every store.
    """
    if interval <= timedelta(0):
        raise ValueError(f"the interval must be positive, got {interval}")
    state_schema = StructType.fromDDL(store_schema(processor))
    result_schema = StructType(state_schema.fields[:])
    result_schema.add("output", StructType.fromDDL(processor.output_schema))
    map_batches = partial(
        _process_batches, processor, micros(interval), to_arrow_schema(result_schema)
    )
    ts_micros = F.coalesce(F.unix_micros("ts"), "stream_micros")
    results = materialize(
        records.unionByName(stores, allowMissingColumns=True)
        .repartition("partition_id")
        .sortWithinPartitions("partition_id", F.asc_nulls_first("log_offset"))
        .select(
            "partition_id",
            F.isnull("log_offset"),
            "msg_key",
            "msg_value",
            ts_micros,
            "entry",
        )
        .mapInArrow(map_batches, result_schema)
    )
    emitted = results.where("output IS NOT NULL")
    tick_ts = F.timestamp_micros("stream_micros").alias("tick_ts")
    return ProcessorResult(
        outputs=emitted.select("partition_id", tick_ts, "output.*"),
        states=results.where("output IS NULL").select(state_schema.names),
    )


def _process_batches(
    processor: TickingProcessor,
    interval: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    results = (
        (partition_id, *result)
        for partition_id, partition_rows in groupby(rows, key=itemgetter(0))
        for result in _process_partition(processor, interval, partition_rows)
    )
    while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def _process_partition(
    processor: TickingProcessor, interval: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    store, stream_micros = {}, None
    for _, is_state_row, key, value, ts_micros, entry in rows:
        if is_state_row:
            stream_micros = ts_micros
            if key is not None:
                store[key] = entry
            continue
        should_tick = (
            stream_micros is None or ts_micros // interval > stream_micros // interval
        )
        stream_micros = (
            ts_micros if stream_micros is None else max(stream_micros, ts_micros)
        )
        for row in processor.process(Record(key, value, ts_micros), store) or ():
            yield stream_micros, None, None, tuple(row)
        for row in should_tick and processor.on_tick(stream_micros, store) or ():
            yield stream_micros, None, None, tuple(row)
    yield stream_micros, None, None, None
    for key, entry in store.items():
        yield stream_micros, key, entry, None
