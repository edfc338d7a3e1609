"""An interpolated n-gram model stored in an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``k`` has one node per k-gram, in lexicographic order, and stores these arrays:

- ``pointers``: the offset of the first child of each node in the previous level;
- ``words``: each node's last word plus a base (the last value before its sibling group), which
  keeps the whole level increasing. A child is found by a successor query on base plus word;
- ``counts``: the cumulative sum of the node counts;
- one byte per node for its discounted probability, and one per parent for its backoff weight.

Smoothing is absolute discounting with a concentration parameter (the power-law form of Huang and
Renals, 2010). For a context with count ``c`` and ``t`` distinct children::

    P(w | context) = (count(w) - discount + (discount * t + concentration) * P(w | shorter))
                     / (c + concentration)

The trie is range-partitioned on the highest-order n-grams, so a frequent context spans several
shards. The n-gram at a bound is a node in both adjacent shards, and only *boundary nodes* need
counts from other shards. Probabilities are therefore independent of the shard bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.ngrams.counting import aggregate_packets
from keyloom.llm.ngrams.elias_fano import EliasFano
from keyloom.llm.ngrams.tallies import KeyedCounts
from keyloom.llm.storage import map_arrays, write_arrays

# Codes quantise sqrt(-log10 p) down to p = 1e-16, giving likely events the finest resolution.
_ZERO, _LAST_CODE, _DECADES = 255, 254, 16
PROBABILITY_OF_CODE = np.append(
    10.0 ** (-_DECADES * (np.arange(_ZERO) / _LAST_CODE) ** 2), 0.0
)

_SHARD_EDGE_SCHEMA = "shard long, place long, path array<long>, count long, children long, size_bytes long"


@dataclass(frozen=True)
class Trie:
    """A model's shard locations and smoothing parameters. Empty if ``size_bytes`` is 0."""

    folder: str
    bounds: np.ndarray
    order: int
    discount: float
    concentration: float
    size_bytes: int = 0

    def answer(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Look up n-grams by traversing the shard's trie from the root.

        Returns two codes per level, encoding the node's probability (zero if the node is missing)
        and its parent's backoff weight (one if the parent is missing).
        """
        codes = np.zeros((2 * self.order, keys.shape[1]), np.uint8)
        codes[::2] = _ZERO
        if not self.size_bytes:
            return codes
        arrays = map_arrays(self._file("nodes", shard)) | map_arrays(
            self._file("weights", shard)
        )
        active = np.arange(keys.shape[1])
        nodes = np.zeros(keys.shape[1], np.int64)
        for level in range(self.order):
            codes[2 * level + 1, active] = arrays[f"backoffs{level}"][nodes]
            words = keys[level, active].astype(np.int64)
            is_new_lookup = (
                np.diff(nodes, prepend=-1) | np.diff(words, prepend=-1)
            ) != 0
            children, exists = _find_children(
                arrays, level, nodes[is_new_lookup], words[is_new_lookup]
            )
            lookup_indices = np.cumsum(is_new_lookup) - 1
            matched = np.flatnonzero(exists[lookup_indices])
            active = active[matched]
            nodes = children[lookup_indices[matched]]
            codes[2 * level, active] = arrays[f"probabilities{level}"][nodes]
        return codes

    def write_nodes(self, shard: int, ngrams: KeyedCounts) -> Iterator[pa.RecordBatch]:
        """Write a shard's levels and yield the first and last parent node of each."""
        upper_bound = self.bounds[:, shard : shard + 1]
        if upper_bound.size:
            ngrams = KeyedCounts(
                np.hstack([ngrams.keys, upper_bound]), np.hstack([ngrams.sums, [[0]]])
            )
        cumulative_counts = np.append(0, np.cumsum(ngrams.sums[0], dtype=np.int64))
        arrays, boundary_nodes = {}, []
        parents = np.array([0, len(ngrams)])
        for level in range(self.order):
            nodes = np.append(ngrams.prefix_starts(level + 1), len(ngrams))
            pointers = np.searchsorted(nodes, parents)
            words = ngrams.keys[level, nodes[:-1]].astype(np.int64) + 1
            last_words = words[pointers[1:] - 1]
            words += np.repeat(np.cumsum(last_words) - last_words, np.diff(pointers))
            arrays |= EliasFano.encode(pointers).to_arrays(f"pointers{level}")
            arrays |= EliasFano.encode(words).to_arrays(f"words{level}")
            arrays |= EliasFano.encode(cumulative_counts[nodes]).to_arrays(
                f"counts{level}"
            )
            boundary_nodes += [
                {
                    "shard": shard,
                    "place": index,
                    "path": ngrams.keys[:level, parents[index]].astype(np.int64),
                    "count": cumulative_counts[parents[index + 1]]
                    - cumulative_counts[parents[index]],
                    "children": pointers[index + 1] - pointers[index],
                }
                for index in {0, len(parents) - 2}
            ]
            parents = nodes
        size_bytes = write_arrays(self._file("nodes", shard), arrays)
        yield pa.RecordBatch.from_pylist(
            [node | {"size_bytes": size_bytes} for node in boundary_nodes]
        )

    def write_weights(self, boundary_nodes: pa.Table) -> pa.Table:
        """Write a shard's probabilities and backoff weights, given global boundary node counts."""
        rows = boundary_nodes.to_pylist()
        shard = rows[0]["shard"]
        arrays = map_arrays(self._file("nodes", shard))
        weights = {}

        def apply_global_totals(
            values: np.ndarray, depth: int, column: str
        ) -> np.ndarray:
            for row in rows:
                if len(row["path"]) == depth:
                    values[row["place"]] = row[column]
            return values

        counts = apply_global_totals(np.zeros(1, np.int64), 0, "count")
        for level in range(self.order):
            denominators = counts + self.concentration
            num_children = np.diff(
                EliasFano.from_arrays(arrays, f"pointers{level}").decode()
            )
            counts = np.diff(EliasFano.from_arrays(arrays, f"counts{level}").decode())
            discounted = apply_global_totals(counts, level + 1, "count") - self.discount
            weights[f"probabilities{level}"] = quantise(
                discounted / np.repeat(denominators, num_children)
            )
            backoff_mass = (
                self.discount * apply_global_totals(num_children, level, "children")
                + self.concentration
            )
            weights[f"backoffs{level}"] = quantise(backoff_mass / denominators)
        size_bytes = write_arrays(self._file("weights", shard), weights)
        return pa.table({"size_bytes": [size_bytes + rows[0]["size_bytes"]]})

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.folder}/{kind}-{shard:06d}.arrow"


def build_trie(packets: DataFrame, trie: Trie) -> Trie:
    """Populate an empty trie from highest-order n-gram packets, which must include its bounds."""
    node_window = Window.partitionBy("path")
    # Adjacent shards that share a node also share exactly one of its children.
    totals = {
        "count": F.sum("count").over(node_window),
        "children": F.sum(F.col("children") - 1).over(node_window) + 1,
    }
    boundary_nodes = aggregate_packets(
        packets, trie.bounds, trie.write_nodes, _SHARD_EDGE_SCHEMA
    ).withColumns(totals)
    shard_sizes = (
        boundary_nodes.repartition(trie.bounds.shape[1] + 1, "shard")
        .groupBy("shard")
        .applyInArrow(lambda group: trie.write_weights(group), "size_bytes long")
    )
    return replace(
        trie, size_bytes=shard_sizes.agg(F.sum("size_bytes")).first()[0] or 0
    )


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest one-byte code for each probability."""
    neg_log_probs = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1.0))
    return np.rint(_LAST_CODE * np.sqrt(neg_log_probs / _DECADES)).astype(np.uint8)


def _find_children(
    arrays: dict[str, np.ndarray], level: int, parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child index for each (parent, word) pair, and a mask of which children exist."""
    pointers = EliasFano.from_arrays(arrays, f"pointers{level}")
    values = EliasFano.from_arrays(arrays, f"words{level}")
    is_new_parent = np.diff(parents, prepend=-1) != 0
    parent_indices = np.cumsum(is_new_parent) - 1
    starts = pointers.at(parents[is_new_parent])
    ends = pointers.at(parents[is_new_parent] + 1)
    bases = np.where(starts > 0, values.at(np.maximum(starts - 1, 0)), 0)
    child_indices, is_equal = values.successor(bases[parent_indices] + words + 1)
    return child_indices, is_equal & (child_indices < ends[parent_indices])
