"""Distributed aggregation of keyed counts.

A corpus has nearly as many distinct n-grams as words, and as Spark rows they would take several
times its size. Each task therefore pre-aggregates its counts, partitions them by key range, and
shuffles each range as one compressed *packet*. A frequent word or phrase simply spans several ranges.

With more than ``MAX_FAN_OUT`` shards, packets would be too small to justify their overhead, so the
shuffle runs in two stages. Packets first go to one of several intermediate *relay* partitions for a
group of adjacent shards, which merges them and repartitions the result by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keyloom.llm.ngrams.tallies import KeyedCounts, iter_shard_slices, combine

PACKET_SCHEMA = "shard int, packet binary"
MAX_FAN_OUT = 4096

_KEYS_PER_FLUSH = 1 << 21


def to_packets(
    partial_counts: Iterable[KeyedCounts], bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts within memory limits and emit packets for :func:`aggregate_packets`."""
    group_size = _shards_per_group(bounds)
    relay_offset = TaskContext.get().partitionId() % group_size
    return _partition_into_packets(
        partial_counts,
        bounds[:, group_size - 1 :: group_size],
        lambda i: i * group_size + relay_offset,
    )


def aggregate_packets(
    packets_df: DataFrame,
    bounds: np.ndarray,
    finalize: Callable[[int, KeyedCounts], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Aggregate each shard's packets in a separate task and pass the merged counts to ``finalize``."""
    num_shards = bounds.shape[1] + 1
    group_size = _shards_per_group(bounds)

    def repartition_by_shard(
        relay_id: int, partial_counts: Iterator[KeyedCounts]
    ) -> Iterator[pa.RecordBatch]:
        start = relay_id - relay_id % group_size
        return _partition_into_packets(
            partial_counts,
            bounds[:, start : start + group_size - 1],
            lambda i: start + i,
        )

    def aggregate_shard(
        shard_id: int, partial_counts: Iterator[KeyedCounts]
    ) -> Iterable[pa.RecordBatch]:
        return finalize(shard_id, *combine(partial_counts))

    if group_size > 1:
        packets_df = _shuffle_packets(
            packets_df, num_shards + group_size, repartition_by_shard, PACKET_SCHEMA
        )
    return _shuffle_packets(packets_df, num_shards, aggregate_shard, schema)


def hash_bounds(num_shards: int) -> np.ndarray:
    """Return shard boundaries that split the 64-bit hash space into equal ranges."""
    return (
        np.arange(1, num_shards, dtype=np.uint64)
        * np.uint64(((1 << 64) - 1) // num_shards)
    )[None]


def _shards_per_group(bounds: np.ndarray) -> int:
    return math.ceil((bounds.shape[1] + 1) / MAX_FAN_OUT)


def _partition_into_packets(
    partial_counts: Iterable[KeyedCounts],
    bounds: np.ndarray,
    get_partition_id: Callable[[int], int],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for counts in combine(partial_counts, _KEYS_PER_FLUSH):
        slices = dict(iter_shard_slices(counts.keys, bounds))
        packets = [
            compressor.compress(_serialize_counts(counts[key_slice]))
            for key_slice in slices.values()
        ]
        del counts
        partition_ids = pa.array(map(get_partition_id, slices), pa.int32())
        yield pa.record_batch(
            {"shard": partition_ids, "packet": pa.array(packets, pa.binary())}
        )


def _shuffle_packets(
    packets_df: DataFrame,
    tasks: int,
    process_partition: Callable[[int, Iterator[KeyedCounts]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    def decode_and_process(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            packets = (
                p.as_py()
                for batch in chain([first_batch], batches)
                for p in batch["packet"]
            )
            partial_counts = (
                _deserialize_counts(zstandard.decompress(packet)) for packet in packets
            )
            yield from process_partition(
                first_batch["shard"][0].as_py(), partial_counts
            )

    return packets_df.repartitionById(tasks, "shard").mapInArrow(
        decode_and_process, schema
    )


def _serialize_counts(counts: KeyedCounts) -> bytes:
    """Serialize counts as a header followed by delta-encoded keys, then sums, both as byte planes."""
    deltas = np.diff(counts.keys, prepend=counts.keys.dtype.type(0))
    sums = counts.sums.astype(np.min_scalar_type(counts.sums.max()))
    header = bytes([len(deltas), deltas.itemsize, len(sums), sums.itemsize])
    return header + _to_byte_planes(deltas) + _to_byte_planes(sums)


def _deserialize_counts(data: bytes) -> KeyedCounts:
    num_words, word_bytes, num_fields, field_bytes = data[:4]
    key_bytes = num_words * word_bytes
    planes = np.frombuffer(data, np.uint8, offset=4).reshape(
        key_bytes + num_fields * field_bytes, -1
    )
    deltas = _from_byte_planes(planes[:key_bytes], word_bytes)
    return KeyedCounts(
        deltas.cumsum(axis=1, dtype=deltas.dtype),
        _from_byte_planes(planes[key_bytes:], field_bytes),
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values[:, :, None].view(np.uint8).transpose(0, 2, 1).tobytes()


def _from_byte_planes(planes: np.ndarray, size: int) -> np.ndarray:
    interleaved = planes.reshape(-1, size, planes.shape[1]).transpose(0, 2, 1).copy()
    return interleaved.view(f"<u{size}")[:, :, 0]
