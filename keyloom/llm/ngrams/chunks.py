"""Chunked corpus tokenization within Spark tasks, and lookups against sharded tables.

A *chunk* is a dictionary of arrays covering a few megabytes of complete texts. Their tokens are
concatenated, and each text is prefixed with a *boundary* token, which also marks the end of a text.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    hash_texts,
    texts_to_buffers,
    group_consecutive_rows,
    iter_text_slices,
    split_words,
)
from keyloom.llm.columns import null_to_empty
from keyloom.llm.ngrams.tallies import (
    KeyedCounts,
    iter_shard_slices,
    distinct,
    find_shard_offsets,
)
from keyloom.llm.storage import is_mounted
from keyloom.plans.lineage import checkpoint_rows

MAPPED_BYTES = "spark.keyloom.mappedBytes"
BOUNDARY_HASH = np.uint64(0)

_MESSAGE_SCHEMA = "chunk long, shard int, layout string, payload binary"
_SAMPLED_TEXTS_PER_SHARD = 128
_SAMPLED_KEYS_PER_SHARD = 256
_MAX_SAMPLED_KEYS = 1 << 22

Chunk = dict[str, Any]


class ShardedTable(Protocol):
    """A range-partitioned lookup table, stored in a directory with one set of files per shard."""

    folder: str
    bounds: np.ndarray
    size_bytes: int

    def answer(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Look up sorted, distinct keys in one shard, returning one column of values per key."""


@dataclass(frozen=True)
class ChunkedDataFrame:
    """A DataFrame and a function that loads its rows as chunks. Deferred until :meth:`to_rows`."""

    source: DataFrame
    load: Callable[[Iterator[pa.RecordBatch]], Iterator[Chunk]]

    def to_rows(
        self, emit: Callable[[Iterator[Chunk]], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``emit`` to each partition's chunks and return the result as a DataFrame."""
        load = self.load
        return self.source.mapInArrow(lambda batches: emit(load(batches)), schema)

    def looked_up(
        self, name: str, table: ShardedTable, key_fn: Callable[[Chunk], np.ndarray]
    ) -> ChunkedDataFrame:
        """Look up each chunk's keys in ``table`` and add the values to the chunk as ``name``.

        Tables of up to ``spark.keyloom.mappedBytes`` on a mounted file system are memory-mapped by
        each task. Otherwise the keys are shuffled to one task per shard and the results are
        shuffled back, so each task reads at most one shard.
        """
        max_mapped_bytes = int(
            self.source.sparkSession.conf.get(MAPPED_BYTES, str(4 << 30))
        )
        if table.size_bytes > max_mapped_bytes or not is_mounted(table.folder):
            return self._asking_by_shuffle(name, table, key_fn)

        def enrich_chunk(chunk: Chunk) -> Chunk:
            keys, inverse = distinct(key_fn(chunk))
            shard_slices = iter_shard_slices(keys, table.bounds)
            results = [
                table.answer(shard, keys[:, part]) for shard, part in shard_slices
            ]
            return chunk | {name: np.hstack(results).take(inverse, axis=1)}

        load = self.load
        return ChunkedDataFrame(
            self.source, lambda batches: map(enrich_chunk, load(batches))
        )

    def _asking_by_shuffle(
        self, name: str, table: ShardedTable, key_fn: Callable[[Chunk], np.ndarray]
    ) -> ChunkedDataFrame:
        def build_requests(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
            for chunk_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                keys, inverse = distinct(key_fn(chunk))
                serialized_chunk = np.frombuffer(
                    zstandard.compress(pickle.dumps((chunk, inverse))), np.uint8
                )
                yield _encode_messages(
                    chunk_id, -1, serialized_chunk[None], [0, len(serialized_chunk)]
                )
                shard_ids, offsets = find_shard_offsets(keys, table.bounds)
                yield _encode_messages(chunk_id, shard_ids, keys, offsets)

        def handle_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for requests in (
                batch[part]
                for batch in batches
                for part in iter_text_slices(batch["payload"])
            ):
                shard, (requested_keys, offsets) = requests["shard"][
                    0
                ].as_py(), _decode_messages(requests)
                keys, inverse = distinct(requested_keys)
                values = table.answer(shard, keys).take(inverse, axis=1)
                yield _encode_messages(
                    requests["chunk"].to_numpy(), shard, values, offsets
                )

        def merge_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
            for first, *rest in group_consecutive_rows(batches, "chunk"):
                chunk, inverse = pickle.loads(
                    zstandard.decompress(first["payload"][0].as_py())
                )
                results = [
                    _decode_messages(part)[0]
                    for part in (first[1:], *rest)
                    if len(part)
                ]
                yield chunk | {name: np.hstack(results).take(inverse, axis=1)}

        # Checkpoint so that chunk ids and contents are stable across task retries.
        messages_df = checkpoint_rows(self.to_rows(build_requests, _MESSAGE_SCHEMA))
        requests_df = messages_df.filter("shard >= 0").repartitionById(
            table.bounds.shape[1] + 1, "shard"
        )
        combined_df = messages_df.filter("shard < 0").union(
            requests_df.mapInArrow(handle_requests, _MESSAGE_SCHEMA)
        )
        return ChunkedDataFrame(
            combined_df.repartition("chunk").sortWithinPartitions("chunk", "shard"),
            merge_responses,
        )


def tokenize_into_chunks(
    documents: DataFrame,
    passthrough_cols: list[str],
    *,
    lower: bool,
    describe: Callable[[pa.Array, TokenizedTexts], Chunk] | None = None,
) -> ChunkedDataFrame:
    """Tokenize the ``text`` column on whitespace and group the texts into chunks.

    Each chunk holds the ``hashes`` of its distinct tokens, each token's index into them
    (``codes``), the boundary token offsets (``starts``), the ``passthrough_cols`` as ``rows``, and
    any fields returned by ``describe``.
    """

    def load_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for part in iter_text_slices(batch["text"]):
                texts = batch["text"][part]
                tokens = split_words(texts, WHITE_SPACE, lower=lower)
                yield {
                    "rows": batch[part].select(passthrough_cols),
                    "hashes": np.append(hash_texts(tokens.distinct), BOUNDARY_HASH),
                    "codes": np.insert(
                        tokens.codes, tokens.starts[:-1], len(tokens.distinct)
                    ),
                    "starts": tokens.starts[:-1] + np.arange(len(texts)),
                    **(describe(texts, tokens) if describe else {}),
                }

    return ChunkedDataFrame(
        documents.select(*passthrough_cols, null_to_empty("text").alias("text")),
        load_chunks,
    )


def token_counts(chunk: Chunk) -> np.ndarray:
    """Return the number of tokens in each text, including its boundary token."""
    return np.diff(np.append(chunk["starts"], len(chunk["codes"])))


def token_positions(chunk: Chunk) -> np.ndarray:
    """Return each token's position within its text, with the boundary token at 0."""
    return np.arange(len(chunk["codes"])) - np.repeat(
        chunk["starts"], token_counts(chunk)
    )


def sample_shard_bounds(
    documents: DataFrame,
    chunk_fn: Callable[[DataFrame], ChunkedDataFrame],
    key_fn: Callable[[Chunk], np.ndarray],
    shard_bytes: int,
) -> np.ndarray:
    """Estimate range bounds so each shard holds the n-grams of about ``shard_bytes`` of text.

    Every bound is an n-gram from the corpus. Sampling only affects which shard an n-gram is stored
    in.
    """
    num_texts, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length(null_to_empty("text")) + 1)
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil((total_bytes or 0) / shard_bytes))
    fraction = min(1.0, num_shards * _SAMPLED_TEXTS_PER_SHARD / max(1, num_texts))
    target_num_keys = min(num_shards * _SAMPLED_KEYS_PER_SHARD, _MAX_SAMPLED_KEYS)
    stride = max(1, int((total_bytes or 0) * fraction / 8 / target_num_keys))

    def subsample_keys(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            keys = key_fn(chunk)[:, ::stride]
            yield _encode_messages(0, 0, keys, [0, keys.shape[1]])

    sample = (
        chunk_fn(documents.sample(fraction, seed=0))
        .to_rows(subsample_keys, _MESSAGE_SCHEMA)
        .toArrow()
    )
    sampled_keys = [
        _decode_messages(batch)[0] for batch in sample.to_batches() if len(batch)
    ]
    if not sampled_keys:
        return np.empty((1, 0), np.uint64)
    counts = KeyedCounts.of(np.hstack(sampled_keys))
    cumulative_counts = np.cumsum(counts.sums[0])
    bound_indices = np.searchsorted(
        cumulative_counts,
        np.arange(1, num_shards) * (cumulative_counts[-1] / num_shards),
    )
    return counts.keys[:, np.unique(bound_indices)]


def _encode_messages(
    chunk_ids: ArrayLike, shard_ids: ArrayLike, matrix: np.ndarray, offsets: ArrayLike
) -> pa.RecordBatch:
    """Split the matrix columns at ``offsets`` and encode each slice as a ``_MESSAGE_SCHEMA`` row."""
    layout = f"({len(matrix)},){matrix.dtype.str}"
    num_messages = len(offsets) - 1
    byte_offsets = np.int32(np.multiply(offsets, np.dtype(layout).itemsize))
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(matrix.T.tobytes())]
    return pa.record_batch(
        {
            "chunk": np.full(num_messages, chunk_ids, np.int64),
            "shard": np.full(num_messages, shard_ids, np.int32),
            "layout": pa.repeat(layout, num_messages),
            "payload": pa.Array.from_buffers(pa.binary(), num_messages, buffers),
        }
    )


def _decode_messages(messages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into a matrix and column offsets. All messages must share one layout."""
    layout = np.dtype(messages["layout"][0].as_py())
    data, offsets = texts_to_buffers(messages["payload"])
    return np.frombuffer(data, layout).T.copy(), offsets // layout.itemsize
