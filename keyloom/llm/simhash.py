"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

A *pivot* is a reference fingerprint, and a fingerprint's Hamming distances to the pivots are its
*coordinates*. By the triangle inequality, fingerprints within ``k`` bits differ by at most ``k`` in
every coordinate. Pairs that exceed this bound are pruned; the remaining candidates are verified.

Coordinates also partition the candidates, so no task has to load all fingerprints. The pivots of
one *family* are zero on a set of *wildcard* bits. Flipping only those bits shifts the distance to
each pivot equally, so the differences between coordinates are unchanged and identify a *cell*.
Families are chosen so that any ``k`` bits are wildcards in at least one, so every near pair shares
a cell. Oversized cells are subdivided by families with fewer wildcard bits, with no loss of recall.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import as_bytes, apply_text_udf
from keyloom.llm.columns import wrap_in_struct, document_key
from keyloom.operators.graphs import connected_components
from keyloom.plans.lineage import materialize
from keyloom.plans.skew import LookupTable, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_ROWS = 1024

_BITS = 64
_HASH_SEED = 42
_PIVOTS_PER_FAMILY = 24
_PIVOTS = np.frombuffer(random.Random(0).randbytes(8 * 32), "<i8")
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    return apply_text_udf(hash_texts, "long")


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id, key, fingerprint, component_id, is_first`` for every document.

    Documents are grouped into connected components, with an edge between fingerprints that are
    within ``max_distance`` bits. ``component_id`` is the component's smallest ``doc_id``, or null
    if all of its ids are null. ``is_first`` flags that document, with ties broken by the lowest
    :func:`document_key`. All texts with no words share a component. Fingerprints are deduplicated
    before the search.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id",
            document_key().alias("key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(find_near_pairs(distinct, max_distance, cell_rows))
    with_roots = lookup_join(
        distinct,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    duplicates = materialize(
        with_roots.filter("copies > 1 OR root IS NOT NULL").select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_docs = LookupTable.stored(
        duplicates.groupBy("root").agg(F.min("first").alias("first"))
    )
    members = LookupTable.stored(
        canonical_docs.join(duplicates.drop("first"), ["root"]).drop("root")
    )
    canonical = F.coalesce("first", sort_key)
    return members.join(fingerprints, ["fingerprint"], "left").select(
        "doc_id",
        "key",
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        (canonical["key"] == F.col("key")).alias("is_first"),
    )


def drop_near_duplicates(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Keep only the first document of each component in a :func:`find_near_duplicates` report."""
    duplicates = (
        report.groupBy("key", "is_first").count().filter("count > 1 OR NOT is_first")
    )
    duplicate_keys = LookupTable.stored(duplicates.select("key", "is_first"))
    flagged = duplicate_keys.join(
        wrap_in_struct(documents, key=document_key()), ["key"], "left"
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicate_keys.rows.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is emitted once per shared cell. Cells with more than ``cell_rows`` fingerprints are
    subdivided until their wildcard bits cannot be split further, then searched regardless of size.
    """
    pending = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("blind"))
    *levels, finest_masks = _build_wildcard_masks(max_distance)
    leaf_cells = []
    for masks in levels:
        cells = _assign_cells(pending, masks)
        cell_sizes = cells.groupBy("cell").count()
        oversized = LookupTable.stored(
            cell_sizes.filter(F.col("count") > cell_rows).select("cell")
        )
        if not oversized.size:
            leaf_cells.append(cells)
            break
        leaf_cells.append(oversized.join(cells, ["cell"], "left_anti"))
        pending = materialize(oversized.join(cells, ["cell"], "left_semi"))
    else:
        leaf_cells.append(_assign_cells(pending, finest_masks))
    return (
        reduce(DataFrame.unionByName, leaf_cells)
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            lambda batches: _search_cells(batches, max_distance), "a long, b long"
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_TO_BITS
    )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _build_wildcard_masks(max_distance: int) -> list[list[int]]:
    """Build masks for each split level, such that at least one covers any ``max_distance`` bits.

    Bit positions are written in base ``2 * max_distance``. Each level uses one digit, and each mask
    selects the positions where that digit has one of ``max_distance`` values (about half of them).
    """
    base = max(2, 2 * max_distance)
    place_values = [
        base**digit for digit in range(_BITS.bit_length()) if base**digit < _BITS
    ]
    levels = []
    for place_value in place_values:
        digits = np.arange(_BITS) // place_value % base
        values = np.unique(digits)
        subsets = combinations(values, min(max_distance, len(values)))
        masks = (
            np.packbits(np.isin(digits, subset), bitorder="little")
            for subset in subsets
        )
        levels.append([int(mask.view("<i8")[0]) for mask in masks])
    return levels


def _assign_cells(df: DataFrame, masks: list[int]) -> DataFrame:
    """Assign each fingerprint to one cell per mask, restricting its wildcard bits to that mask."""
    value = F.col("fingerprint")
    wildcard_bits = F.col("blind")
    fixed_bits = F.bitwise_not(wildcard_bits)
    centred_distances = [
        F.bit_count(value.bitwiseXOR(fixed_bits.bitwiseAND(pivot))) - F.bit_count(value)
        for pivot in _PIVOTS[:_PIVOTS_PER_FAMILY].tolist()
    ]
    return (
        df.withColumn(
            "mask", F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
        )
        .select(value, wildcard_bits.bitwiseAND(F.col("mask")).alias("blind"))
        .withColumn("cell", F.xxhash64(wildcard_bits, *centred_distances))
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find near pairs in rows sorted by cell, buffering the last cell as it may span batches."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.append(cells, batch["cell"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield from _sweep_cells(
            cells[:last_cell_start], fingerprints[:last_cell_start], max_distance
        )
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield from _sweep_cells(cells, fingerprints, max_distance)


def _sweep_cells(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's near pairs, using a ``max_distance`` window over the first coordinate."""
    distances = _hamming_distance(fingerprints[:, None], _PIVOTS)
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    left = np.arange(len(cells))
    for gap in count(1):
        left = left[left + gap < len(cells)]
        in_window = distances[left + gap, 0] - distances[left, 0] <= max_distance
        left = left[in_window & (cells[left + gap] == cells[left])]
        if not len(left):
            return
        candidates = left[
            np.abs(distances[left + gap] - distances[left]).max(axis=1) <= max_distance
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + gap]
        is_near = (_hamming_distance(a, b) <= max_distance) & (a != b)
        if is_near.any():
            yield pa.record_batch(
                {"a": np.minimum(a, b)[is_near], "b": np.maximum(a, b)[is_near]}
            )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).view(np.int8)
