"""Stateful per-key processing of records in event-time order with user-defined Python.

This logic cannot be merged from partial results, so each key's records are processed
sequentially, without collecting them. Spark sorts the records and streams them through Python in
Arrow batches, with only the current key's state in memory. A key that is too large for one task
is split into slices, each processed by a separate task that resumes from the previous state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import pairwise, repeat
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom import settings
from keyloom.operators.records import TIME_ORDER
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import BLOCK_COLUMN, OrderedGroups
from keyloom.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Record(NamedTuple):
    """An input record passed to a processor."""

    key: str
    value: str | None
    micros: int

    @property
    def ts(self) -> datetime:
        """The record's event time in UTC."""
        return _EPOCH + timedelta(microseconds=self.micros)


class Processor(ABC):
    """Base class for user-defined stateful processors.

    Both schemas are DDL strings, such as ``"last string, seen bigint"``. Failed tasks may be
    retried, so ``process`` should have no side effects beyond updating the state.
    """

    state_schema: str
    output_schema: str = "nothing boolean"

    @abstractmethod
    def initial_state(self) -> dict[str, Any]:
        """Return the state for a new key, as a mapping of field names to values."""

    @abstractmethod
    def process(self, record: Record, state: dict[str, Any]) -> Iterable[tuple] | None:
        """Update ``state`` in place, and return or yield any output rows."""

    def process_many(
        self,
        key: str,
        values: list[str | None],
        micros: list[int],
        state: dict[str, Any],
    ) -> Iterable[tuple]:
        """Process consecutive records for one key. Override to avoid per-record call overhead."""
        for record in map(Record, repeat(key), values, micros):
            if rows := self.process(record, state):
                yield from rows


@dataclass(frozen=True)
class ProcessorResult:
    """The emitted rows and the updated state of each processed key, both with ``msg_key``."""

    outputs: DataFrame
    states: DataFrame


def process_in_order(
    records: DataFrame, processor: Processor, states: DataFrame | None = None
) -> ProcessorResult:
    """Process each key's records in event-time order, resuming from ``states`` if available."""
    records = records.where(F.isnotnull("msg_key"))
    groups = OrderedGroups(
        records,
        ["msg_key"],
        TIME_ORDER,
        least_rows=settings.get_task_rows(records.sparkSession),
        blocks_per_share=1,
    )
    sliced = groups.label(records)
    results = [
        _process_slice(sliced.where(F.col(BLOCK_COLUMN) == 0), states, processor)
    ]
    if groups.block_count == 1:
        return results[0]

    remaining = materialize(
        sliced.where(F.col(BLOCK_COLUMN) > 0).sortWithinPartitions(BLOCK_COLUMN)
    )
    is_skewed = groups.is_heavy(records)
    skewed_states = results[0].states.where(is_skewed)
    for block in range(1, groups.block_count):
        results.append(
            _process_slice(
                remaining.where(F.col(BLOCK_COLUMN) == block), skewed_states, processor
            )
        )
        skewed_states = results[-1].states
    return ProcessorResult(
        outputs=reduce(DataFrame.unionByName, (result.outputs for result in results)),
        states=results[0].states.where(~is_skewed).unionByName(skewed_states),
    )


def fold_in_order(
    records: DataFrame, start: Any, reducer: Callable[[Any, str], Any], result_type: str
) -> DataFrame:
    """Fold each key's values in event-time order and return ``msg_key, records, result``.

    ``reducer(acc, value)`` returns the updated accumulator, whose Spark type is ``result_type``.
    """
    return process_in_order(records, Fold(start, reducer, result_type)).states


class Fold(Processor):
    """A processor that folds values on a stream, with state fields ``records`` and ``result``."""

    def __init__(
        self, start: Any, reducer: Callable[[Any, str], Any], result_type: str
    ):
        self.state_schema = f"records bigint, result {result_type}"
        self._start = start
        self._step = reducer

    def initial_state(self) -> dict[str, Any]:
        """Return the initial state, copying the start value so the reducer can mutate it."""
        return {"records": 0, "result": deepcopy(self._start)}

    def process(self, record: Record, state: dict[str, Any]) -> None:
        """Fold a single record into the state."""
        self.process_many(record.key, [record.value], [record.micros], state)

    def process_many(
        self,
        key: str,
        values: list[str | None],
        micros: list[int],
        state: dict[str, Any],
    ) -> Iterable[tuple]:
        """Fold a batch of values into the state."""
        state["records"] += len(values)
        state["result"] = reduce(self._step, values, state["result"])
        return ()


def _process_slice(
    records: DataFrame, states: DataFrame | None, processor: Processor
) -> ProcessorResult:
    state_schema = StructType.fromDDL(processor.state_schema)
    result_schema = (
        StructType()
        .add("msg_key", "string")
        .add("output", StructType.fromDDL(processor.output_schema))
        .add("state", state_schema)
    )
    input_df = records.withColumn("state", F.lit(None).cast(state_schema))
    if states is not None:
        # State rows have a null timestamp, so they sort before the records for their key.
        saved_states = states.select(
            "msg_key", F.struct(*state_schema.names).alias("state")
        )
        input_df = input_df.unionByName(saved_states, allowMissingColumns=True)
    results = materialize(
        input_df.repartition("msg_key")
        .sortWithinPartitions("msg_key", *TIME_ORDER)
        .select("msg_key", "msg_value", F.unix_micros("ts").alias("micros"), "state")
        .mapInArrow(
            partial(_process_batches, processor, to_arrow_schema(result_schema)),
            result_schema,
        )
    )
    return ProcessorResult(
        outputs=results.where("output IS NOT NULL").select("msg_key", "output.*"),
        states=results.where("state IS NOT NULL").select("msg_key", "state.*"),
    )


def _process_batches(
    processor: Processor, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    current_key, state = None, None
    for batch in batches:
        results = []
        for key, saved_state, values, micros in _iter_key_groups(batch):
            if key != current_key:
                if current_key is not None:
                    results.append((current_key, None, state))
                current_key = key
                state = saved_state or processor.initial_state()
            for row in processor.process_many(key, values, micros, state):
                results.append((key, tuple(row), None))
        yield to_record_batch(results)
    if current_key is not None:
        yield to_record_batch([(current_key, None, state)])


def _iter_key_groups(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, dict | None, list, list]]:
    """Yield each key in a sorted batch with its saved state (if present), values and timestamps."""
    keys = batch["msg_key"].to_numpy(zero_copy_only=False)
    values = batch["msg_value"].to_numpy(zero_copy_only=False).tolist()
    micros = batch["micros"].fill_null(0).to_numpy().tolist()
    is_state_row = batch["state"].is_valid().to_numpy(zero_copy_only=False).tolist()
    saved_states = iter(batch["state"].drop_null().to_pylist())
    key_boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    for start, end in pairwise([0, *key_boundaries, len(keys)]):
        records_start = start + is_state_row[start]
        state = next(saved_states) if is_state_row[start] else None
        yield keys[start], state, values[records_start:end], micros[records_start:end]
