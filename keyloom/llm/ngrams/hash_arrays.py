"""Per-key sums stored in arrays sorted by 64-bit hash and looked up by binary search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom.llm.ngrams.counting import aggregate_packets
from keyloom.llm.ngrams.tallies import KeyedCounts
from keyloom.llm.storage import map_arrays, write_arrays

SHARD_SUMMARY_SCHEMA = "shard int, entries long, total long, size_bytes long"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashArray:
    """A sharded lookup table with one file per non-empty key range.

    ``bases`` holds the cumulative entry count before each shard, and ``total`` is the sum of the
    first field. Keys are compared only by hash, so collisions are not detected.
    """

    folder: str
    bounds: np.ndarray
    fields: int
    bases: np.ndarray
    total: int
    size_bytes: int

    @classmethod
    def of_shards(
        cls, folder: str, bounds: np.ndarray, num_fields: int, summaries: pa.Table
    ) -> HashArray:
        """Build the table from the shard summaries returned by :func:`write_shard`."""
        shard_ids, entry_counts, totals, sizes = (
            column.to_numpy() for column in summaries.columns
        )
        bases = np.zeros(bounds.shape[1] + 2, np.int64)
        bases[shard_ids + 1] = entry_counts
        return cls(
            folder,
            bounds,
            num_fields,
            bases.cumsum(),
            int(totals.sum()),
            int(sizes.sum()),
        )

    @property
    def entries(self) -> int:
        """The number of keys."""
        return int(self.bases[-1])

    def answer(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Return each key's global rank and sums. Missing keys get rank ``entries`` and zeros."""
        values = np.zeros((1 + self.fields, keys.shape[1]), np.int64)
        values[0] = self.entries
        if self.bases[shard] < self.bases[shard + 1]:
            arrays = map_arrays(_file(self.folder, shard))
            query_hashes = hash_keys(keys)
            indices = np.searchsorted(arrays["hashes"][:-1], query_hashes)
            matches = np.flatnonzero(arrays["hashes"][indices] == query_hashes)
            values[0, matches] = self.bases[shard] + indices[matches]
            values[1:, matches] = arrays["sums"].reshape(self.fields, -1)[
                :, indices[matches]
            ]
        return values


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Combine each key's word hashes into one 64-bit hash. Single-word keys are unchanged."""
    hashes = keys[0].astype(np.uint64)
    for word_hashes in keys[1:]:
        hashes *= _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> 29) ^ word_hashes) * _HASH_MULTIPLIER
    return hashes


def write_shard(folder: str, shard: int, counts: KeyedCounts) -> pa.RecordBatch:
    """Write one shard and return its summary as a ``SHARD_SUMMARY_SCHEMA`` row."""
    hashes = hash_keys(counts.keys)
    order = np.argsort(hashes)
    sums = counts.sums.astype(np.min_scalar_type(counts.sums.max(initial=0))).take(
        order, axis=1
    )
    size_bytes = write_arrays(
        _file(folder, shard), {"hashes": hashes[order], "sums": sums.ravel()}
    )
    summary = {
        "entries": [len(counts)],
        "total": [int(sums[0].sum())],
        "size_bytes": [size_bytes],
    }
    return pa.record_batch({"shard": np.int32([shard])} | summary)


def build_hash_array(
    packets: DataFrame, bounds: np.ndarray, num_fields: int, folder: str
) -> HashArray:
    """Aggregate packets by key and write the resulting shards to ``folder``."""

    def finalize_shard(shard: int, counts: KeyedCounts) -> Iterator[pa.RecordBatch]:
        yield write_shard(folder, shard, counts)

    summaries = aggregate_packets(
        packets, bounds, finalize_shard, SHARD_SUMMARY_SCHEMA
    ).toArrow()
    return HashArray.of_shards(folder, bounds, num_fields, summaries)


def _file(folder: str, shard: int) -> str:
    return f"{folder}/hashes-{shard:06d}.arrow"
