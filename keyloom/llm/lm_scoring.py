"""Score documents with an n-gram language model of the corpus, stored in an Elias-Fano trie.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The model
retains every word and n-gram in the training data, so its size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyloom import settings
from keyloom.llm.ngrams.chunks import (
    Chunk,
    ChunkedDataFrame,
    token_positions,
    sample_shard_bounds,
    tokenize_into_chunks,
    token_counts,
)
from keyloom.llm.ngrams.counting import PACKET_SCHEMA, hash_bounds, to_packets
from keyloom.llm.ngrams.hash_arrays import HashArray, build_hash_array
from keyloom.llm.ngrams.tallies import KeyedCounts
from keyloom.llm.ngrams.trie import PROBABILITY_OF_CODE, Trie, build_trie

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary of token counts and IDs, and an n-gram trie over those IDs."""

    vocabulary: HashArray
    trie: Trie


def train_language_model(
    documents: DataFrame,
    output_dir: str,
    *,
    order: int = 3,
    discount: float = 0.9,
    concentration: float = 20.0,
    shard_bytes: int = 10 << 20,
) -> LanguageModel:
    """Count all n-grams in the documents and write the model to ``output_dir`` on shared storage.

    Each task builds the trie for about ``shard_bytes`` of text and needs roughly 20 times that in
    memory. A null or empty text contributes only its end token, and rows are not deduplicated.
    A model trained on no documents has an empty vocabulary and assigns every text probability 1.
    """
    if order < 1 or not 0 < discount < 1 or concentration < 0:
        raise ValueError("need order >= 1, 0 < discount < 1 and concentration >= 0")
    vocabulary = _count_tokens(documents, f"{output_dir}/vocabulary")

    def build_ngrams(chunk: Chunk) -> np.ndarray:
        return _build_padded_ngrams(chunk, vocabulary, order)

    bounds = sample_shard_bounds(
        documents,
        lambda df: _encode_tokens(df, vocabulary, []),
        build_ngrams,
        shard_bytes,
    )
    packets = _encode_tokens(documents, vocabulary, []).to_rows(
        lambda chunks: to_packets(
            (KeyedCounts.of(build_ngrams(chunk)) for chunk in chunks), bounds
        ),
        PACKET_SCHEMA,
    )
    empty_trie = Trie(f"{output_dir}/trie", bounds, order, discount, concentration)
    return LanguageModel(vocabulary, build_trie(packets, empty_trie))


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every document.

    ``score`` is the model's log10 probability of the text, with all out-of-vocabulary tokens mapped
    to one symbol. ``unigram_score`` is the log10 probability under a unigram baseline with add-0.5
    smoothing of the exact token counts. A null or empty text consists of only the end token.
    """
    vocabulary, trie = model.vocabulary, model.trie

    def score_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            counts = chunk["known"][1]
            codes = chunk["codes"]
            starts = chunk["starts"]
            unigram_log_probs = np.log10(
                (counts + 0.5) / (vocabulary.total + 0.5 * (vocabulary.entries + 1))
            )
            ngram_log_probs = np.log10(
                _next_token_probabilities(chunk, vocabulary.entries + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["rows"]["doc_id"],
                    "n_tokens": token_counts(chunk),
                    "n_known": np.add.reduceat(
                        (counts > 0)[codes], starts, dtype=np.int64
                    ),
                    "unigram_score": np.add.reduceat(unigram_log_probs[codes], starts),
                    "score": np.add.reduceat(ngram_log_probs, starts),
                }
            )

    trie_lookups = _encode_tokens(documents, vocabulary, ["doc_id"]).looked_up(
        "walks", trie, lambda chunk: _build_padded_ngrams(chunk, vocabulary, trie.order)
    )
    return trie_lookups.to_rows(
        score_chunks, f"{documents.select('doc_id').schema.toDDL()}, {_SCORES_SCHEMA}"
    )


def _count_tokens(documents: DataFrame, output_dir: str) -> HashArray:
    bounds = hash_bounds(settings.get_shuffle_partitions(documents.sparkSession))

    def count_chunk_tokens(chunk: Chunk) -> KeyedCounts:
        return KeyedCounts.of(chunk["hashes"][None], np.bincount(chunk["codes"])[None])

    packets = tokenize_into_chunks(documents, [], lower=True).to_rows(
        lambda chunks: to_packets(map(count_chunk_tokens, chunks), bounds),
        PACKET_SCHEMA,
    )
    return build_hash_array(packets, bounds, 1, output_dir)


def _encode_tokens(
    documents: DataFrame, vocabulary: HashArray, passthrough_columns: list[str]
) -> ChunkedDataFrame:
    """Tokenize documents into chunks, adding each distinct token's ID and count as ``known``."""
    chunks = tokenize_into_chunks(documents, passthrough_columns, lower=True)
    return chunks.looked_up("known", vocabulary, lambda chunk: chunk["hashes"][None])


def _build_padded_ngrams(chunk: Chunk, vocabulary: HashArray, order: int) -> np.ndarray:
    """Build the n-gram starting at each token, padded with boundary tokens past the text's end."""
    id_dtype = np.uint32 if vocabulary.entries < 1 << 32 else np.uint64
    token_ids = chunk["known"][0].astype(id_dtype)[chunk["codes"]]
    ngrams = np.stack([np.roll(token_ids, -offset) for offset in range(order)])
    is_boundary, has_ended = np.zeros((2, len(token_ids)), bool)
    is_boundary[chunk["starts"]] = True
    for offset in range(2, order):
        has_ended |= np.roll(is_boundary, 1 - offset)
        ngrams[offset, has_ended] = token_ids[0]
    return ngrams


def _next_token_probabilities(chunk: Chunk, vocab_size: int) -> np.ndarray:
    """Return the probability of the next token at each position.

    The last position in a text predicts the end token. With ``level`` words of context, the trie
    traversal that reaches the next token starts ``level - 1`` positions earlier.
    """
    positions = token_positions(chunk)
    probabilities = np.full(len(positions), 1 / vocab_size)
    for level, (prob_codes, backoff_codes) in enumerate(
        chunk["walks"].reshape(-1, 2, len(positions))
    ):
        interpolated = (
            PROBABILITY_OF_CODE[np.roll(backoff_codes, level - 1)] * probabilities
        )
        interpolated += PROBABILITY_OF_CODE[np.roll(prob_codes, level - 1)]
        probabilities = np.where(positions >= level - 1, interpolated, probabilities)
    return probabilities
