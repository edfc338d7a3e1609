"""Utilities for processing Arrow text batches within a task, a few megabytes at a time."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.llm.columns import null_to_empty

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, stored as indices into ``distinct``.

    The words of text ``i`` are ``codes[starts[i]:starts[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(
            np.append(0, np.cumsum(word_values, dtype=np.int64))[self.starts]
        )


def split_words(texts: pa.Array, separators: bytes, *, lower: bool) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII ``separators``, which must include whitespace."""
    table = bytearray(range(256))
    if lower:
        table[ord("A") : ord("Z") + 1] = string.ascii_lowercase.encode()
    for separator in separators:
        table[separator] = ord(" ")
    data, offsets = texts_to_buffers(texts)
    trimmed = pc.ascii_trim_whitespace(
        texts_from_buffers(data.tobytes().translate(table), offsets)
    )
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    starts = word_lists.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), starts)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`texts_to_buffers`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into balanced slices of whole texts, each up to roughly ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).to_numpy()
    return iter_balanced_slices(
        np.append(0, np.cumsum(sizes, dtype=np.int64)), SLICE_BYTES
    )


def iter_balanced_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items delimited by ``offsets`` into balanced slices up to roughly ``target_size``."""
    target_offsets = np.linspace(
        0, offsets[-1], int(offsets[-1]) // target_size + 1, endpoint=False
    )
    bounds = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(offsets) - 1)
    )
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by a non-null column, yielding each group as batch slices."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    groups = groupby(
        chain.from_iterable(map(split_batch, batches)),
        lambda batch: batch[column][0].as_py(),
    )
    return (group for _, group in groups)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, passing nulls as empty strings."""

    def apply_in_slices(texts):
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(null_to_empty(column))
