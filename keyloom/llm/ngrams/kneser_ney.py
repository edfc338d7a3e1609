"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) stored in sorted hash arrays.

Spark aggregates the highest-order n-gram counts. Each lower order uses continuation counts (the
number of distinct preceding words) derived from the order above; n-grams at the start of a text
keep their raw count. Each order has three discounts, estimated from the number of n-grams with
counts one to four. Words are represented by their 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyloom.llm.ngrams.chunks import (
    BOUNDARY_HASH,
    Chunk,
    ChunkedDataFrame,
    token_positions,
    sample_shard_bounds,
    tokenize_into_chunks,
)
from keyloom.llm.ngrams.counting import (
    PACKET_SCHEMA,
    hash_bounds,
    aggregate_packets,
    to_packets,
)
from keyloom.llm.ngrams.hash_arrays import (
    HashArray,
    build_hash_array,
    hash_keys,
    write_shard,
)
from keyloom.llm.ngrams.tallies import KeyedCounts, distinct
from keyloom.plans.lineage import materialize

# Used when the corpus is too small or too unusual to estimate valid discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Per context: total count, pruned count, and the number of stored n-grams with count 1, 2 and 3+.
_CONTEXT_FIELDS = 5

# Output of one shard of one order: a summary row, context packets and lower-order n-gram packets.
_SHARD_OUTPUT_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int32(),
        "packet": pa.binary(),
        "entries": pa.int64(),
        "total": pa.int64(),
        "size_bytes": pa.int64(),
        "with_count": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class KneserNey:
    """Counts and discounts per order, lowest first, plus aggregate statistics for each context."""

    counts: tuple[HashArray, ...]
    discounts: tuple[tuple[float, float, float], ...]
    contexts: HashArray

    def log_probabilities(self, chunk: Chunk) -> np.ndarray:
        """Return the log10 probability of each token in a chunk prepared by :func:`with_counts`.

        Unigrams and one-word contexts are computed per distinct token, then mapped to occurrences.
        """
        codes = chunk["codes"]
        probabilities = 1 / (self.counts[0].entries + 1)
        for order, discounts in enumerate(self.discounts, 1):
            counts, stats = chunk[f"counts{order}"][1], chunk[f"contexts{order}"]
            total = stats[1]
            backoff_mass = stats[2] + sum(
                discount * n for discount, n in zip(discounts, stats[3:])
            )
            if order == 2:
                total = total[codes]
                backoff_mass = backoff_mass[codes]
            discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
            interpolated = (discounted + backoff_mass * probabilities) / np.maximum(
                total, 1
            )
            probabilities = np.where(total > 0, interpolated, probabilities)
            if order == 1:
                probabilities = probabilities[np.roll(codes, -1)]
        return np.log10(probabilities)


def train_kneser_ney(
    documents: DataFrame,
    output_dir: str,
    *,
    where: Column | None = None,
    order: int = 2,
    min_count: int = 2,
    shard_bytes: int = 16 << 20,
) -> KneserNey:
    """Train a case-sensitive word n-gram model and write it to a shared directory.

    N-grams of two or more words with a count below ``min_count`` are counted but not stored, and
    their probability mass goes to the next lower order. A threshold of 2 stops a text's own n-grams
    from inflating its probability, so the model can score its training corpus.

    Only documents matching ``where`` are counted. Shards are sized from all documents, so an
    expensive predicate runs on one pass and a sample, versus three passes for a pre-filtered input.
    """
    if order < 1:
        raise ValueError("order must be at least 1")

    def filter_and_tokenize(df: DataFrame) -> ChunkedDataFrame:
        return tokenize_into_chunks(
            df if where is None else df.where(where), [], lower=False
        )

    extract_ngrams = partial(_ngrams_per_token, order=order)
    bounds = sample_shard_bounds(
        documents, filter_and_tokenize, extract_ngrams, shard_bytes
    )
    context_bounds = hash_bounds(bounds.shape[1] + 1)
    packets = filter_and_tokenize(documents).to_rows(
        partial(_count_ngrams, order=order, bounds=bounds), PACKET_SCHEMA
    )

    counts, discounts, context_packets = [], [], []
    for current_order in range(order, 0, -1):
        location = f"{output_dir}/order-{current_order}"
        shorter_bounds = distinct(bounds[: current_order - 1])[0]
        prune_threshold = min_count if current_order > 1 else 1
        finalize = partial(
            _finalize_shard, location, prune_threshold, shorter_bounds, context_bounds
        )
        shard_output = materialize(
            aggregate_packets(
                packets, bounds, finalize, from_arrow_schema(_SHARD_OUTPUT_SCHEMA)
            )
        )
        summaries = shard_output.where("kind = 'summary'")
        shard_stats = summaries.select(
            "shard", "entries", "total", "size_bytes"
        ).toArrow()
        counts_of_counts = summaries.select(
            [F.sum(F.col("with_count")[n]) for n in range(4)]
        ).first()
        counts.insert(0, HashArray.of_shards(location, bounds, 1, shard_stats))
        discounts.insert(0, estimate_discounts(*counts_of_counts))
        context_packets.append(
            shard_output.where("kind = 'contexts'").select("shard", "packet")
        )
        packets = shard_output.where("kind = 'shorter'").select("shard", "packet")
        bounds = shorter_bounds
    context_stats = build_hash_array(
        reduce(DataFrame.union, context_packets),
        context_bounds,
        _CONTEXT_FIELDS,
        f"{output_dir}/contexts",
    )
    return KneserNey(tuple(counts), tuple(discounts), context_stats)


def with_counts(chunks: ChunkedDataFrame, model: KneserNey) -> ChunkedDataFrame:
    """Attach the counts and context statistics required by :meth:`KneserNey.log_probabilities`.

    Unigram counts and one-word context statistics are looked up once per distinct token in a
    chunk. Longer n-grams and contexts are looked up for every token.
    """
    for order, counts in enumerate(model.counts, 1):
        ngram_key_fn = (
            partial(_ngrams_per_token, order=order) if order > 1 else _unigram_keys
        )
        context_key_fn = partial(_chunk_context_keys, order=order)
        chunks = chunks.looked_up(f"counts{order}", counts, ngram_key_fn)
        chunks = chunks.looked_up(f"contexts{order}", model.contexts, context_key_fn)
    return chunks


def estimate_discounts(*counts_of_counts: int | None) -> tuple[float, float, float]:
    """Estimate discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        n - (n + 1) * ratio * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _count_ngrams(
    chunks: Iterator[Chunk], order: int, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return to_packets(
        (KeyedCounts.of(_ngrams_per_token(chunk, order)) for chunk in chunks), bounds
    )


def _finalize_shard(
    location: str,
    min_count: int,
    shorter_bounds: np.ndarray,
    context_bounds: np.ndarray,
    shard: int,
    ngrams: KeyedCounts,
) -> Iterator[pa.RecordBatch]:
    """Write one shard and yield its summary, partial context statistics and lower-order counts."""
    counts = ngrams.sums[0].astype(np.int64, copy=False)
    order = len(ngrams.keys)
    is_stored = counts >= min_count
    summary = write_shard(location, shard, ngrams[is_stored])
    counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
    yield _tag_with_kind(
        "summary", summary.append_column("with_count", pa.array([counts_of_counts]))
    )

    context_starts = ngrams.prefix_starts(order - 1)
    count_buckets = np.minimum(counts, 3).astype(np.uint8) * is_stored
    fields = [counts, counts * ~is_stored, *(count_buckets == n for n in (1, 2, 3))]
    sums = np.stack(
        [np.add.reduceat(field, context_starts, dtype=np.int64) for field in fields]
    )
    contexts = KeyedCounts.of(_context_keys(ngrams.keys[:, context_starts]), sums)
    yield from (
        _tag_with_kind("contexts", batch)
        for batch in to_packets([contexts], context_bounds)
    )

    if order > 1:
        is_text_start = (ngrams.keys[1] == BOUNDARY_HASH) & (order > 2)
        lower_order = KeyedCounts.of(
            ngrams.keys[1:], np.where(is_text_start, counts, 1)[None]
        )
        yield from (
            _tag_with_kind("shorter", batch)
            for batch in to_packets([lower_order], shorter_bounds)
        )


def _tag_with_kind(kind: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [row | {"kind": kind} for row in batch.to_pylist()], _SHARD_OUTPUT_SCHEMA
    )


def _unigram_keys(chunk: Chunk) -> np.ndarray:
    """Return a unigram key for each distinct token."""
    return (chunk["hashes"] >> 32).astype(np.uint32)[None]


def _ngrams_per_token(chunk: Chunk, order: int) -> np.ndarray:
    """For each token, return the n-gram ending at the next token, left-padded with boundaries."""
    words = _unigram_keys(chunk).take(chunk["codes"])
    ngrams = np.stack([np.roll(words, lag) for lag in range(order - 2, -2, -1)])
    for lag in range(1, order - 1):
        ngrams[order - 2 - lag, token_positions(chunk) < lag] = BOUNDARY_HASH
    return ngrams


def _chunk_context_keys(chunk: Chunk, order: int) -> np.ndarray:
    """Return context keys: one for unigrams, one per distinct token for bigrams, else per token."""
    if order > 2:
        return _context_keys(_ngrams_per_token(chunk, order))
    words = _unigram_keys(chunk)
    return _context_keys(words[:, :1] if order == 1 else np.vstack([words, words]))


def _context_keys(ngrams: np.ndarray) -> np.ndarray:
    orders = np.full_like(ngrams[:1], len(ngrams))
    return hash_keys(np.vstack([orders, ngrams[:-1]]))[None]
