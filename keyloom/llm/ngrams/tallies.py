"""Sort-based aggregation of n-gram counts by key, used within a task before and after a shuffle.

Keys are a matrix of unsigned integers with one *column* per n-gram and one row per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np


@dataclass(frozen=True)
class KeyedCounts:
    """Distinct keys in lexicographic order, each with a column of sums."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> KeyedCounts:
        """Sum ``values`` by key, or count the occurrences of each key if no values are given."""
        sort_indices, group_starts = _sort_and_group_keys(keys)
        if values is None:
            sums = np.diff(np.append(group_starts, len(sort_indices)))[None]
        else:
            sums = np.add.reduceat(
                values.take(sort_indices, axis=1), group_starts, axis=1, dtype=np.int64
            )
        return cls(keys.take(sort_indices[group_starts], axis=1), sums)

    @classmethod
    def merged(cls, partials: list[KeyedCounts]) -> KeyedCounts:
        """Merge partial aggregates, summing by key."""
        if len(partials) == 1:
            return partials[0]
        return cls.of(
            np.hstack([p.keys for p in partials]), np.hstack([p.sums for p in partials])
        )

    def __len__(self) -> int:
        return self.keys.shape[1]

    def __getitem__(self, index: slice | np.ndarray) -> KeyedCounts:
        return KeyedCounts(self.keys[:, index], self.sums[:, index])

    def prefix_starts(self, prefix_length: int) -> np.ndarray:
        """Return the start offset of each group of keys sharing a ``prefix_length``-word prefix."""
        prefixes = self.keys[:prefix_length]
        prefix_changed = (prefixes[:, 1:] != prefixes[:, :-1]).any(axis=0)
        return np.flatnonzero(np.append(len(self) > 0, prefix_changed))


def combine(
    partials: Iterable[KeyedCounts], most_keys: float = float("inf")
) -> Iterator[KeyedCounts]:
    """Merge partial aggregates incrementally, flushing when the result nears ``most_keys`` keys."""
    buffer: list[KeyedCounts] = []
    num_buffered_keys = 0
    for counts in partials:
        buffer.append(counts)
        num_buffered_keys += len(counts)
        if num_buffered_keys >= min(most_keys, max(1 << 21, 2 * len(buffer[0]))):
            buffer = [KeyedCounts.merged(buffer)]
            num_buffered_keys = len(buffer[0])
            if 4 * num_buffered_keys >= 3 * most_keys:
                yield buffer.pop()
                num_buffered_keys = 0
    if buffer:
        buffer = [KeyedCounts.merged(buffer)]
        yield buffer.pop()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    sort_indices, group_starts = _sort_and_group_keys(keys)
    inverse = np.empty(len(sort_indices), np.int32)
    inverse[sort_indices] = np.repeat(
        np.arange(len(group_starts)),
        np.diff(np.append(group_starts, len(sort_indices))),
    )
    return keys.take(sort_indices[group_starts], axis=1), inverse


def find_shard_offsets(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty shard ids for sorted keys, and the offsets delimiting each shard.

    Each bound is the first key of the next shard.
    """

    def is_below_bound(indices: np.ndarray, search_ids: np.ndarray) -> np.ndarray:
        below = np.zeros(len(indices), bool)
        for key, bound in zip(keys[::-1, indices], bounds[::-1, search_ids]):
            below = (key < bound) | ((key == bound) & below)
        return below

    num_keys = keys.shape[1]
    num_bounds = bounds.shape[1]
    starts = np.append(
        0,
        bisect(
            np.zeros(num_bounds, np.int64),
            np.full(num_bounds, num_keys),
            is_below_bound,
        ),
    )
    shards = np.flatnonzero(np.diff(starts, append=num_keys))
    return shards, np.append(starts[shards], num_keys)


def iter_shard_slices(
    keys: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Iterate over the shards from :func:`find_shard_offsets` as ``(shard, key slice)`` pairs."""
    shards, offsets = find_shard_offsets(keys, bounds)
    return zip(shards.tolist(), starmap(slice, pairwise(offsets.tolist())))


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_below: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run a vectorized binary search for the first index in each range not below its target.

    ``is_below`` receives the indices to probe and the ids of the searches they belong to.
    """
    result = low.copy()
    search_ids = np.flatnonzero(low < high)
    low, high = low[search_ids], high[search_ids]
    while len(search_ids):
        middle = (low + high) >> 1
        below = is_below(middle, search_ids)
        low = np.where(below, middle + 1, low)
        high = np.where(below, high, middle)
        active = np.flatnonzero(low < high)
        if len(active) < len(search_ids):
            result[search_ids] = low
            search_ids = search_ids[active]
            low = low[active]
            high = high[active]
    return result


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key group's start offset in sorted order."""
    if not keys.shape[1]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    packed = np.zeros(keys.shape[1], np.uint64)
    used_bits = 0
    for words in keys:
        min_word = words.min()
        bits = int(words.max() - min_word).bit_length()
        if used_bits + bits > 64:
            unique_prefixes, ranks = np.unique(packed, return_inverse=True)
            packed = ranks.view(np.uint64)
            used_bits = len(unique_prefixes).bit_length()
        if used_bits + bits > 64:
            raise OverflowError(
                f"words of {bits} bits are too wide for {len(packed)} keys"
            )
        packed <<= bits
        packed |= words - min_word
        used_bits += bits
    sort_indices = np.argsort(packed)
    packed = packed[sort_indices]
    return sort_indices, np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
