"""Elias-Fano encoding of sorted non-negative integers, with vectorized reads of the encoded data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np

from keyloom.llm.ngrams.tallies import bisect

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << np.uint64(7)
_BLOCK_SIZE = 1 << 16

# Row b lists the positions of the set bits in byte b, followed by those of the unset bits.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of ``n`` values up to ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits of each value are packed into ``lows``. The high bits of the ``i``-th value form
    its *bucket* and set bit ``bucket + i + 1`` of ``highs``, so the ``b``-th zero directly precedes
    bucket ``b``. ``ones`` and ``zeros`` hold cumulative bit counts before each word of ``highs``.
    """

    header: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        size, max_value = len(values), int(values[-1])
        low_bits = min(max(0, (max_value // size).bit_length() - 1), 56)
        bits = np.zeros(((max_value >> low_bits) + size + 66) // 64 * 64, np.uint8)
        lows = []
        for start in range(0, size, _BLOCK_SIZE):
            block = values[start : start + _BLOCK_SIZE].astype("<i8")
            bits[(block >> low_bits) + np.arange(start + 1, start + 1 + len(block))] = 1
            unpacked = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            lows.append(np.packbits(unpacked[:, :low_bits], bitorder="little"))
        highs = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.append(0, np.cumsum(np.bitwise_count(highs[:-1]), dtype=np.int64))
        return cls(
            np.array([size, max_value, low_bits], np.int64),
            np.concatenate([*lows, np.zeros(8, np.uint8)]),
            highs,
            ones.astype(np.uint32),
            (64 * np.arange(len(highs)) - ones).astype(np.uint32),
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], prefix: str) -> EliasFano:
        """Load the sequence that :meth:`to_arrays` exported under ``prefix``."""
        return cls(*(arrays[f"{prefix}.{field.name}"] for field in fields(cls)))

    def to_arrays(self, prefix: str) -> dict[str, np.ndarray]:
        """Export the sequence as named arrays for storage."""
        return {
            f"{prefix}.{field_name}": array for field_name, array in vars(self).items()
        }

    def decode(self) -> np.ndarray:
        """Decode the full sequence."""
        indices = np.arange(self.header[0])
        bit_positions = np.flatnonzero(
            np.unpackbits(self.highs.view(np.uint8), bitorder="little")
        )
        return (bit_positions - indices - 1) << self.header[2] | self._low(indices)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        buckets = self._select(indices, self.ones, np.uint64(0)) - indices - 1
        return buckets << self.header[2] | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        size, max_value, low_bits = self.header.tolist()
        targets = np.minimum(targets, max_value + 1)
        buckets = targets >> low_bits
        target_lows = targets & ((1 << low_bits) - 1)
        start = self._bucket_start(buckets)
        end = self._bucket_start(buckets + 1)
        indices = bisect(
            start, end, lambda mid, active: self._low(mid) < target_lows[active]
        )
        return indices, (indices < end) & (
            self._low(np.minimum(indices, size - 1)) == target_lows
        )

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        return self._select(buckets, self.zeros, ~np.uint64(0)) - buckets

    def _low(self, indices: np.ndarray) -> np.ndarray:
        low_bits = int(self.header[2])
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * low_bits
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << low_bits) - 1
        )

    def _select(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: np.uint64
    ) -> np.ndarray:
        """Locate set bits in ``highs ^ xor_mask`` by rank, searching by word, byte, then bit."""
        word_indices = (
            np.searchsorted(prefix_counts, ranks.astype(np.uint32), side="right") - 1
        )
        words = self.highs[word_indices] ^ xor_mask
        rank_in_word = (ranks - prefix_counts[word_indices]).view(np.uint64)
        byte_prefix_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        skipped_bytes_mask = (
            (rank_in_word * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_prefix_counts
        ) & _BYTE_MSB_MASK
        shifts = np.bitwise_count(skipped_bytes_mask) << 3
        rank_in_byte = rank_in_word - (byte_prefix_counts << 8 >> shifts & 0xFF)
        lookup_indices = (words >> shifts & 0xFF) << 3 | rank_in_byte
        return (
            (word_indices << 6)
            + shifts
            + _SET_BIT_POSITIONS[lookup_indices.view(np.int64)]
        )
