"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

Documents are sorted by ``doc_id`` or kept in input order, and stored in shards of four files each:

- ``.bin``: token ids, as little-endian unsigned 16-bit integers (32-bit for larger vocabularies);
- ``.idx``: unsigned 64-bit offsets into the token ids, one per document plus a final end offset;
- ``.ids``: each document's 64-bit ``doc_id``;
- ``.nul``: 64-bit indices of the documents whose ``doc_id`` is null; usually empty.

The manifest lists the shards in order, each with its ``base``, the total token count of all
preceding shards. Adding ``base`` to a shard-local offset gives the global offset in the corpus, so
tasks can write their shards without waiting for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.llm.batches import (
    iter_balanced_slices,
    group_consecutive_rows,
    iter_text_slices,
)
from keyloom.llm.columns import null_to_empty
from keyloom.llm.sharding import compute_shard_bounds, sort_into_shards, shard_sort_key
from keyloom.llm.storage import (
    commit,
    iter_manifest_entries,
    create_manifest_tasks,
    read_buffer,
    published,
    require_uncommitted,
)
from keyloom.llm.tokenizing import Encoder
from keyloom.plans.lineage import materialize

_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenShard:
    """A memory-mapped shard. ``null_ids`` holds the indices of documents with a null ``doc_id``."""

    base: int
    ids: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    null_ids: np.ndarray

    @classmethod
    def open(cls, directory: str, entry: dict) -> TokenShard:
        """Memory-map a shard's files and validate their sizes against its manifest entry."""
        stem = f"{directory}/{entry['name']}"
        n_docs = entry["documents"]
        dtypes = {"bin": entry["dtype"], "idx": "<u8", "ids": "<i8", "nul": "<i8"}
        arrays = [
            np.frombuffer(read_buffer(f"{stem}.{ext}"), dtype)
            for ext, dtype in dtypes.items()
        ]
        if list(map(len, arrays)) != [
            entry["tokens"],
            n_docs + 1,
            n_docs,
            entry["null_ids"],
        ]:
            raise ValueError(
                f"the files of {stem} do not have the sizes that the manifest gives"
            )
        return cls(entry["base"], *arrays)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this shard."""
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


def bundled_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    documents: DataFrame,
    directory: str,
    tokenizer_file: str,
    *,
    end_id: int,
    keep_order: bool = False,
    shard_bytes: int = 96 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the shards to an uncommitted directory.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates.
    Null ids sort first, and rows with the same id are ordered deterministically based on their
    text. Each task processes about ``shard_bytes`` of text. The same rows always produce identical
    files, and empty input produces an empty manifest.

    Use ``keep_order`` for input that is already ordered, such as a stored mixture. This skips the
    shuffle and writes one shard per input file split. Rows are ordered by file name and position
    within the file, or by partition if the input is not file-based.
    """
    require_uncommitted(directory)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for index, group in enumerate(group_consecutive_rows(batches, "origin")):
            first_batch = next(group)
            name = f"tokens-{first_batch['shard'][0].as_py():06d}-{index:04d}"
            chunks = (
                b[s]
                for b in chain([first_batch], group)
                for s in iter_text_slices(b["text"])
            )
            totals = _write_files(f"{directory}/{name}", chunks, encoder, end_id, dtype)
            entry = {"origin": first_batch["origin"][0].as_py(), "name": name} | totals
            yield pa.RecordBatch.from_pylist([entry])

    df = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    shards = _shard_in_input_order(df) if keep_order else _shard_by_id(df, shard_bytes)
    schema = "origin string, name string, documents long, null_ids long, tokens long"
    shard_stats = shards.mapInArrow(write_shards, schema).toArrow()
    sorted_stats = shard_stats.sort_by([("origin", "ascending"), ("name", "ascending")])
    entries = sorted_stats.drop_columns("origin").to_pylist()
    bases = accumulate((entry["tokens"] for entry in entries), initial=0)
    layout = {"dtype": dtype, "end_id": end_id}
    commit(
        directory,
        [entry | layout | {"base": base} for entry, base in zip(entries, bases)],
    )


def read_token_files(
    spark: SparkSession, directory: str, *, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each committed document, using one task per shard.

    ``start`` is the total token count of all preceding documents. ``ids`` is an array or, if
    ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in iter_manifest_entries(batches):
            shard = TokenShard.open(directory, entry)
            for doc_slice in iter_balanced_slices(shard.offsets, _IDS_PER_BATCH):
                yield _read_document_batch(shard, doc_slice, packed)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return create_manifest_tasks(spark, directory).mapInArrow(read_shards, schema)


def _shard_by_id(df: DataFrame, shard_bytes: int) -> DataFrame:
    df = df.withColumn("place", shard_sort_key("doc_id", "text"))
    sizes = materialize(df.select("place", (F.octet_length("text") + 1).alias("bytes")))
    shards = sort_into_shards(
        df, compute_shard_bounds(sizes, shard_bytes), "doc_id", "place.hash"
    )
    return shards.withColumn("origin", F.lit(""))


def _shard_in_input_order(df: DataFrame) -> DataFrame:
    """Tag each row with its source file split, because Spark assigns splits to tasks by size."""
    origin = F.format_string(
        "%s %020d", F.input_file_name(), F.input_file_block_start()
    )
    return df.withColumns({"shard": F.spark_partition_id(), "origin": origin})


def _write_files(
    stem: str,
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    dtype: str,
) -> dict[str, int]:
    n_docs = n_null_ids = n_tokens = 0
    with (
        published(f"{stem}.bin") as token_file,
        published(f"{stem}.idx") as offset_file,
        published(f"{stem}.ids") as doc_id_file,
        published(f"{stem}.nul") as null_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            token_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
            offset_file.write(
                (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
            )
            doc_id_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            null_file.write(
                (n_docs + np.flatnonzero(batch["doc_id"].is_null())).astype("<i8")
            )
            n_docs += len(batch)
            n_null_ids += batch["doc_id"].null_count
            n_tokens += len(ids) + len(batch)
    return {"documents": n_docs, "null_ids": n_null_ids, "tokens": n_tokens}


def _read_document_batch(
    shard: TokenShard, doc_slice: slice, packed: bool
) -> pa.RecordBatch:
    offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1].astype(np.int64)
    ids = shard.ids[offsets[0] : offsets[-1]].astype("<i4")
    batch_offsets = np.int32(offsets - offsets[0])
    if packed:
        buffers = [None, pa.py_buffer(4 * batch_offsets), pa.py_buffer(ids)]
        values = pa.Array.from_buffers(pa.binary(), len(batch_offsets) - 1, buffers)
    else:
        values = pa.ListArray.from_arrays(batch_offsets, ids)
    null_mask = np.isin(np.arange(doc_slice.start, doc_slice.stop), shard.null_ids)
    return pa.record_batch(
        {
            "doc_id": pa.array(shard.doc_ids[doc_slice], mask=null_mask),
            "start": shard.base + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": values,
        }
    )
