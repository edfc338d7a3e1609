"""Encode texts with the ``tokenizers`` library, caching each distinct word's token ids per task."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyloom.llm.batches import texts_from_buffers, texts_to_buffers

_MAX_CACHE_BYTES = 32 << 20
_PIECES_PER_CALL = 512

# Bytes that cannot start a whitespace character. Non-ASCII ones start with 0xC2 or 0xE1 to 0xE3.
_IS_NON_WHITESPACE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class Encoder:
    """Encode texts as token ids without adding special tokens.

    Special token strings that appear in the input are encoded as ordinary text.

    A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the
    resulting boundaries. Texts are therefore split into *pieces* where that regex is guaranteed to
    split, and each piece's token ids are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            id_lists = [self._ids_of(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*id_lists), np.uint32), np.cumsum(
                [0, *map(len, id_lists)]
            )
        data, text_starts = texts_to_buffers(texts)
        piece_starts = _find_split_offsets(data, text_starts)
        pieces = texts_from_buffers(data, piece_starts).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        cached_ids = pa.LargeListArray.from_arrays(self._offsets, self._ids)
        encoded = cached_ids.take(cache_indices).take(pieces.indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(piece_starts, text_starts)]
        return encoded.flatten().to_numpy(), offsets

    def _ids_of(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``pieces``, encoding and caching any misses."""
        if self._pieces.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        chunks = (
            misses[i : i + _PIECES_PER_CALL]
            for i in range(0, len(misses), _PIECES_PER_CALL)
        )
        id_lists = (self._ids_of(chunk.to_pylist()) for chunk in chunks)
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        # Tokens cover each piece exactly, so cumulative byte lengths give each piece's end offset.
        ends = (
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), texts_to_buffers(misses)[1][1:]
            )
            + 1
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        return cache_indices


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or ``None`` if the tokenizer is not plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config.get("normalizer")
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (
            pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        )
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in config.get("added_tokens", []))
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    byte_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    byte_lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return byte_lengths


def _find_split_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex always splits, plus the end offset of the data.

    Splits occur before a space or line feed that ends a whitespace run within a text, after such a
    line feed, and between an ASCII letter and a following non-letter ASCII character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_inner_non_space = np.append(_IS_NON_WHITESPACE_BYTE.take(data), False)
    is_inner_non_space[text_starts] = False
    precedes_non_space = is_inner_non_space[1:-1]
    ends_line = (data[:-1] == ord("\n")) & precedes_non_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ends_line | ((data[:-1] == ord(" ")) & precedes_non_space)
    is_boundary[1:-1] |= ends_line | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
